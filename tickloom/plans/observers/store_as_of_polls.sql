WITH looks AS (
    SELECT poll_id, poll_ms - offset_ms AS as_of_ms, symbol || '_volume_agg' AS metric_key,
        unnest(['global_vwap', 'vwap_1m', 'close_1m']) AS metric_field
    FROM {{poll_readings}}
), writes AS (
    SELECT * FROM metric_writes
    QUALIFY row_number() OVER (PARTITION BY metric_key, metric_field, written_ms ORDER BY write_id DESC) = 1
), found AS (
    SELECT looks.*, metric_value, if(metric_value IS NULL, NULL, as_of_ms - written_ms) AS age_ms
    FROM looks ASOF LEFT JOIN writes
        ON looks.metric_key = writes.metric_key AND looks.metric_field = writes.metric_field AND as_of_ms >= written_ms
)
SELECT poll_id, as_of_ms,
    max(metric_value) FILTER (metric_field = 'global_vwap') AS global_vwap,
    max(age_ms) FILTER (metric_field = 'global_vwap') AS global_vwap_age_ms,
    max(metric_value) FILTER (metric_field = 'vwap_1m') AS vwap_1m,
    max(age_ms) FILTER (metric_field = 'vwap_1m') AS vwap_1m_age_ms,
    max(metric_value) FILTER (metric_field = 'close_1m') AS close_1m,
    max(age_ms) FILTER (metric_field = 'close_1m') AS close_1m_age_ms
FROM found
GROUP BY ALL
