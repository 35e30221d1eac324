SELECT symbol, minute_ms AS window_start_ms, minute_ms + 60000 AS window_end_ms,
    first(price ORDER BY event_time, trade_id NULLS FIRST, price) AS open_1m,
    max(price) AS high_1m,
    min(price) AS low_1m,
    last(price ORDER BY event_time, trade_id NULLS FIRST, price) AS close_1m,
    sum(quantity) AS volume_1m_tumble,
    strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS candle_end_time,
    CASE WHEN open_1m = 0 THEN 'Pending' WHEN close_1m >= open_1m THEN 'Bullish' ELSE 'Bearish' END AS trend,
    window_end_ms <= (SELECT max(event_time) - 3000 FROM trades) AS is_closed
FROM {{timed_trades}}
GROUP BY symbol, minute_ms
