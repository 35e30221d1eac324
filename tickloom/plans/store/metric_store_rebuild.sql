WITH computed AS {{computed_fields}}
SELECT metric_key, metric_field, 'rebuilt' AS origin, text_value, number_value
FROM computed
WHERE text_value IS NOT NULL OR number_value IS NOT NULL
UNION ALL
SELECT metric_key, metric_field, 'kept', metric_value, NULL
FROM {{metric_store_upsert}} ANTI JOIN computed USING (metric_key, metric_field)
