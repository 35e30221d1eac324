SELECT observer_id, probe_id, end_ms IS NOT NULL AND server_ms IS NOT NULL AS is_calibrated,
    coalesce(floor((start_ms + end_ms) / 2)::BIGINT - server_ms, 0) AS offset_ms
FROM clock_probes
QUALIFY row_number() OVER (PARTITION BY observer_id ORDER BY start_ms, probe_id) = 1
