SELECT make_timestamp(event_time * 1000)::DATE AS trade_date,
    hour(make_timestamp(event_time * 1000))::INT AS trade_hour,
    symbol, count(*) AS trade_rows, count(trade_id) AS trade_count, sum(quantity) AS volume,
    min(event_time) AS first_ms, max(event_time) AS last_ms
FROM {{frame_publish_stream}}
GROUP BY ALL
