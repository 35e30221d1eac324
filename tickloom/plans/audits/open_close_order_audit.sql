SELECT symbol, floor(event_time / 60000)::BIGINT * 60000 + 60000 AS window_end_ms, count(*) AS trade_rows,
    first(price ORDER BY event_time, trade_id NULLS FIRST, price) AS event_open,
    first(price ORDER BY append_ms, partition_no, record_offset) AS arrival_open,
    last(price ORDER BY event_time, trade_id NULLS FIRST, price) AS event_close,
    last(price ORDER BY append_ms, partition_no, record_offset) AS arrival_close
FROM {{valid_records}}
GROUP BY 1, 2
HAVING event_open != arrival_open OR event_close != arrival_close
