SELECT size_minutes, symbol, floor(minute_ms / 60000 / size_minutes)::BIGINT * 60000 * size_minutes AS window_start_ms,
    first(price ORDER BY event_time, trade_id NULLS FIRST, price) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY event_time, trade_id NULLS FIRST, price) AS close_price,
    sum(quantity) AS volume, count(trade_id) AS trade_count, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS size_minutes FROM {{timed_trades}})
GROUP BY ALL
