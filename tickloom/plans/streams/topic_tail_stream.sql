WITH records AS (
    SELECT *, append_ms > (SELECT (min(append_ms) + max(append_ms)) >> 1 FROM trade_records) AS is_consumed
    FROM {{decoded_records}}
)
SELECT 'crypto-trades' AS topic, partition_no,
    min(record_offset) FILTER (is_consumed) AS first_offset, max(record_offset) FILTER (is_consumed) AS last_offset,
    count(*) FILTER (is_consumed) AS records, count(*) FILTER (is_consumed AND is_valid) AS valid_records,
    bool_and(is_consumed) AS is_new
FROM records
GROUP BY partition_no
HAVING bool_or(is_consumed)
