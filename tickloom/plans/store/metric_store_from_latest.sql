WITH later_records AS (
    SELECT * FROM trade_records WHERE append_ms > (SELECT (min(append_ms) + max(append_ms)) // 2 FROM trade_records)
), computed AS (
    WITH trade_records AS (SELECT * FROM later_records), trades AS {{valid_records}}
    SELECT * FROM {{computed_fields}}
)
SELECT metric_key, metric_field, 'live' AS origin, text_value, number_value
FROM computed
WHERE text_value IS NOT NULL OR number_value IS NOT NULL
UNION ALL
SELECT metric_key, metric_field, 'kept', metric_value, NULL
FROM {{metric_store_upsert}} ANTI JOIN computed USING (metric_key, metric_field)
