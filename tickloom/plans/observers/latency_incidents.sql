WITH measured AS (
    SELECT *, floor((poll_ms - offset_ms) / 5000)::BIGINT AS slot, latency_ms >= 1000 AS is_red
    FROM {{poll_readings}}
    WHERE is_reading
), bad AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) AS incident
    FROM measured
    GROUP BY slot
    HAVING count(*) FILTER (is_red) * 2 > count(*)
)
SELECT min(slot) * 5000 AS start_ms, max(slot) * 5000 + 5000 AS end_ms, count(*) AS readings,
    count(*) FILTER (is_red) AS red_readings, count(DISTINCT observer_id) FILTER (is_red) AS observers,
    max(latency_ms) AS max_latency_ms
FROM measured JOIN bad USING (slot)
GROUP BY incident
