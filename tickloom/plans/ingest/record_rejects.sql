SELECT partition_no, record_offset, append_ms,
    CASE
        WHEN try(json_type(decode(record_value))) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN event_time IS NULL THEN 'no_event_time'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN price IS NULL THEN 'no_price'
        ELSE 'no_quantity'
    END AS reason
FROM {{decoded_records}} JOIN trade_records USING (partition_no, record_offset, append_ms)
WHERE topic = 'crypto-trades' AND NOT is_valid
