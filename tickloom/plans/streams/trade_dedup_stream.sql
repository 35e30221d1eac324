WITH delivered AS (SELECT * EXCLUDE (partition_no, record_offset, append_ms) FROM {{valid_records}})
SELECT DISTINCT * FROM delivered WHERE trade_id IS NOT NULL
UNION ALL
SELECT * FROM delivered WHERE trade_id IS NULL
