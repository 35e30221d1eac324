SELECT poll_id, observer_id, symbol, poll_ms, if(is_reading OR seen_ms IS NULL, 'Active', 'Idle') AS state,
    latency_ms, if(state = 'Idle', (poll_ms - reading_ms) / 1000, 0) AS idle_sec,
    CASE WHEN latency_ms < 300 THEN 'green' WHEN latency_ms < 1000 THEN 'yellow' ELSE 'red' END AS band
FROM {{poll_readings}}
