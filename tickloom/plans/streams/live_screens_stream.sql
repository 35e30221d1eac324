-- Each poll gets a store of its own, under its poll id, from the writes that it could have seen.
WITH looks AS (
    SELECT DISTINCT poll_id, observer_id, symbol, poll_ms, coalesce(offset_ms, 0) AS offset_ms
    FROM polls LEFT JOIN {{clock_offsets}} USING (observer_id)
), visible AS (
    SELECT poll_id::VARCHAR AS metric_key, metric_field, 0 AS written_ms, 0 AS write_id,
        arg_max_null(metric_value, (written_ms, write_id)) AS metric_value
    FROM looks JOIN metric_writes AS writes
        ON writes.metric_key = symbol || '_volume_agg' AND writes.written_ms <= poll_ms - offset_ms
    GROUP BY poll_id, metric_field
), seen AS (
    WITH metric_writes AS (SELECT * FROM visible)
    SELECT metric_key::BIGINT AS poll_id, * EXCLUDE (metric_key) FROM {{key_snapshots}}
), shown AS (
    SELECT * EXCLUDE (is_readable) FROM seen WHERE is_readable
), states AS (
    WITH polls AS (
        SELECT poll_id, observer_id, symbol, poll_ms, event_time AS latest_event_ms FROM looks JOIN shown USING (poll_id)
    )
    SELECT poll_id, state, latency_ms, idle_sec, band FROM {{feed_states}}
)
SELECT looks.*, CASE WHEN is_readable THEN 'shown' WHEN NOT is_readable THEN 'unreadable' ELSE 'waiting' END AS screen,
    states.* EXCLUDE (poll_id), shown.* EXCLUDE (poll_id)
FROM looks
LEFT JOIN seen ON seen.poll_id = looks.poll_id
LEFT JOIN states ON states.poll_id = looks.poll_id
LEFT JOIN shown ON shown.poll_id = looks.poll_id
