WITH log AS (
    SELECT *, floor(append_ms / 60000)::BIGINT * 60000 AS minute_ms,
        count(*) OVER (PARTITION BY topic, partition_no, floor(append_ms / 1000)) AS in_second,
        count(record_key) OVER (PARTITION BY topic, partition_no, floor(append_ms / 60000), record_key) AS with_key
    FROM trade_records
)
SELECT topic, partition_no, minute_ms, count(*) AS records,
    sum(coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0))::BIGINT AS total_bytes,
    max(in_second) AS peak_per_second, count(DISTINCT record_key) AS distinct_keys, max(with_key) AS top_key_records
FROM log
GROUP BY ALL
