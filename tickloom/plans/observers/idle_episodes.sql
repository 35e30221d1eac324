SELECT observer_id, symbol, reading_id AS first_poll_id, reading_ms AS since_ms, latest_event_ms,
    count(*) - 1 AS idle_polls, max(poll_ms) - reading_ms AS idle_ms,
    lead(reading_id) OVER (PARTITION BY observer_id, symbol ORDER BY reading_ms, reading_id) IS NOT NULL AS has_resumed
FROM {{poll_readings}}
WHERE latest_event_ms > 0
GROUP BY observer_id, symbol, reading_id, reading_ms, latest_event_ms
QUALIFY idle_polls > 0
