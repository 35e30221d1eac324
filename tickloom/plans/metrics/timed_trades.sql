-- The trades that have an event time, with the starts of the periods that hold it.
SELECT *,
    floor(event_time / 5000)::BIGINT * 5000 AS slide_ms,
    floor(event_time / 60000)::BIGINT * 60000 AS minute_ms,
    floor(event_time / 3600000)::BIGINT * 3600000 AS hour_ms
FROM trades
WHERE event_time IS NOT NULL
