-- Every distinct poll with its observer's offset, and the reading that it is or repeats.
WITH seen AS (
    SELECT DISTINCT polls.*, coalesce(offset_ms, 0) AS offset_ms,
        if(latest_event_ms > 0, latest_event_ms, NULL) AS seen_ms
    FROM polls LEFT JOIN {{clock_offsets}} USING (observer_id)
), marked AS (
    SELECT *, seen_ms IS NOT NULL AND seen_ms IS DISTINCT FROM
        lag(seen_ms IGNORE NULLS) OVER (PARTITION BY observer_id, symbol ORDER BY poll_ms, poll_id) AS is_reading
    FROM seen
)
SELECT *,
    last_value(if(is_reading, poll_ms, NULL) IGNORE NULLS) OVER so_far AS reading_ms,
    last_value(if(is_reading, poll_id, NULL) IGNORE NULLS) OVER so_far AS reading_id,
    if(seen_ms IS NULL, 0, greatest(reading_ms - offset_ms - seen_ms, 0)) AS latency_ms
FROM marked
WINDOW so_far AS (PARTITION BY observer_id, symbol ORDER BY poll_ms, poll_id)
