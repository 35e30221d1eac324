-- Every record of the trade topic with its trade columns.
WITH objects AS (
    SELECT partition_no, record_offset, append_ms, try(decode(record_value)) AS body,
        CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS j
    FROM trade_records
    WHERE topic = 'crypto-trades'
)
SELECT partition_no, record_offset, append_ms,
    if(json_type(j, 'event_time') LIKE '%BIGINT', try_cast(j ->> 'event_time' AS BIGINT), NULL) AS event_time,
    if(json_type(j, 'symbol') = 'VARCHAR', j ->> 'symbol', NULL) AS symbol,
    if(json_type(j, 'trade_id') LIKE '%BIGINT', try_cast(j ->> 'trade_id' AS BIGINT), NULL) AS trade_id,
    CASE WHEN json_type(j, 'price') != 'VARCHAR' AND isfinite(try_cast(j ->> 'price' AS DOUBLE))
        THEN try_cast(j ->> 'price' AS DOUBLE) END AS price,
    CASE WHEN json_type(j, 'quantity') != 'VARCHAR' AND isfinite(try_cast(j ->> 'quantity' AS DOUBLE))
        THEN try_cast(j ->> 'quantity' AS DOUBLE) END AS quantity,
    if(json_type(j, 'trade_time') LIKE '%BIGINT', try_cast(j ->> 'trade_time' AS BIGINT), NULL) AS trade_time,
    if(json_type(j, 'is_buyer_maker') = 'BOOLEAN', (j ->> 'is_buyer_maker') = 'true', NULL) AS is_buyer_maker,
    event_time IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AS is_valid
FROM objects
