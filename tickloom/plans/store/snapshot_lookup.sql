SELECT symbol, list(metric_field ORDER BY metric_field) AS field_names,
    list(metric_value ORDER BY metric_field) AS field_values
FROM (SELECT DISTINCT symbol FROM polls) JOIN {{metric_store_upsert}} ON metric_key = symbol || '_volume_agg'
GROUP BY symbol
