SELECT symbol, minute_ms AS window_start_ms, last(price ORDER BY event_time, trade_id NULLS FIRST, price) AS close_1m
FROM {{timed_trades}}
WHERE price > 0
GROUP BY ALL
