WITH records AS {{valid_records}}
SELECT 'stopped' AS phase, * FROM (
    WITH trades AS (
        SELECT * FROM records WHERE event_time <= (SELECT (min(event_time) + max(event_time)) >> 1 FROM records)
    )
    SELECT * FROM {{all_metrics}}
)
UNION ALL
SELECT 'resumed', * FROM {{metric_store_stream}}
