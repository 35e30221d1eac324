WITH answered AS (
    SELECT *, floor((start_ms + end_ms) / 2)::BIGINT - server_ms AS offset_ms,
        server_ms - min(server_ms) OVER (PARTITION BY observer_id) AS elapsed_ms
    FROM clock_probes
    WHERE end_ms IS NOT NULL AND server_ms IS NOT NULL
)
SELECT observer_id, count(*) AS probes,
    first(offset_ms ORDER BY start_ms, probe_id) AS first_offset_ms,
    last(offset_ms ORDER BY start_ms, probe_id) AS last_offset_ms,
    first(offset_ms ORDER BY end_ms - start_ms, start_ms, probe_id) AS best_offset_ms,
    CASE
        WHEN max(elapsed_ms) = 0 THEN NULL
        WHEN abs(regr_slope(offset_ms, elapsed_ms) * 1e6) < 0.001 THEN 0
        ELSE regr_slope(offset_ms, elapsed_ms) * 1e6
    END AS drift_ppm
FROM answered
GROUP BY observer_id
