SELECT metric_key, metric_field, metric_value, written_ms, write_id
FROM metric_writes
QUALIFY row_number() OVER (PARTITION BY metric_key, metric_field ORDER BY written_ms DESC, write_id DESC) = 1
    AND metric_value IS NOT NULL
