-- Each last poll gets a store of its own, under its poll id, from the writes that it could have seen.
WITH looks AS (
    SELECT states.*, coalesce(offset_ms, 0) AS offset_ms
    FROM {{feed_states}} AS states LEFT JOIN {{clock_offsets}} USING (observer_id)
    QUALIFY row_number() OVER (PARTITION BY observer_id, symbol ORDER BY poll_ms DESC, poll_id DESC) = 1
), visible AS (
    SELECT poll_id::VARCHAR AS metric_key, metric_field, metric_value, written_ms, write_id
    FROM looks JOIN metric_writes AS writes
        ON writes.metric_key = symbol || '_volume_agg' AND written_ms <= poll_ms - offset_ms
), seen AS (
    WITH metric_writes AS (SELECT * FROM visible)
    SELECT * FROM {{key_snapshots}}
)
SELECT observer_id, symbol, poll_ms, offset_ms, state, latency_ms, idle_sec, band,
    CASE WHEN seen.is_readable THEN 'shown' WHEN NOT seen.is_readable THEN 'unreadable' ELSE 'waiting' END AS screen,
    shown.* EXCLUDE (metric_key, is_readable)
FROM looks
LEFT JOIN seen ON seen.metric_key = poll_id::VARCHAR
LEFT JOIN (SELECT * FROM seen WHERE is_readable) AS shown ON shown.metric_key = poll_id::VARCHAR
