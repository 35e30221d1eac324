SELECT * FROM {{cumulative_metrics}}
