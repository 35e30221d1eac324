WITH trades AS {{valid_records}}
SELECT * FROM {{all_metrics}}
