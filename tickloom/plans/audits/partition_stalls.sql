SELECT topic, partition_no, append_ms AS last_append_ms,
    lead(append_ms) OVER (PARTITION BY topic, partition_no ORDER BY append_ms) AS resumed_ms,
    coalesce(resumed_ms, max(append_ms) OVER ()) - last_append_ms AS stalled_ms
FROM trade_records
QUALIFY stalled_ms > 30000
