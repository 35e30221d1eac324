-- Every valid record with the greatest event time that was appended before it.
SELECT *, floor(event_time / 60000)::BIGINT * 60000 + 60000 AS window_end_ms,
    max(event_time) OVER (ORDER BY append_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier_ms
FROM {{valid_records}}
