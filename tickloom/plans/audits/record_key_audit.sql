WITH keyed AS (
    SELECT symbol, partition_no, record_key, count(*) OVER (PARTITION BY symbol, partition_no) AS in_partition
    FROM {{valid_records}} JOIN trade_records USING (partition_no, record_offset)
    WHERE topic = 'crypto-trades'
)
SELECT symbol, count(*) AS records,
    count(*) FILTER (record_key IS NULL) AS keyless_records,
    count(*) FILTER (record_key != encode(symbol)) AS foreign_key_records,
    count(DISTINCT partition_no) AS "partitions",
    first(partition_no ORDER BY in_partition DESC, partition_no) AS main_partition_no,
    count(*) - max(in_partition) AS strayed_records
FROM keyed
GROUP BY symbol
