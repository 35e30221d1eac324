WITH answers AS (
    SELECT observer_id, end_ms, arg_max(floor((start_ms + end_ms) / 2)::BIGINT - server_ms, probe_id) AS fresh_ms
    FROM clock_probes
    WHERE end_ms IS NOT NULL AND server_ms IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT r.observer_id, fresh_ms - offset_ms AS error_ms, latency_ms, poll_ms - fresh_ms - seen_ms AS fresh_latency_ms
    FROM {{poll_readings}} AS r ASOF JOIN answers AS a ON r.observer_id = a.observer_id AND poll_ms >= end_ms
    WHERE is_reading
)
SELECT observer_id, count(*) AS readings, avg(error_ms) AS mean_error_ms, max(abs(error_ms)) AS max_error_ms,
    count(*) FILTER (
        (latency_ms < 300) != (fresh_latency_ms < 300) OR (latency_ms < 1000) != (fresh_latency_ms < 1000)
    ) AS wrong_bands
FROM compared
GROUP BY observer_id
