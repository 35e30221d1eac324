SELECT * EXCLUDE (window_start_ms)
FROM {{sliding_metrics}}
WHERE window_end_ms <= (SELECT max(event_time) - 3000 FROM trades)
