SELECT symbol, lag(trade_id) OVER ids + 1 AS first_missing_id, trade_id - 1 AS last_missing_id,
    trade_id - lag(trade_id) OVER ids - 1 AS missing_trades,
    lag(max(event_time)) OVER ids AS before_ms, min(event_time) AS after_ms
FROM trades
WHERE trade_id IS NOT NULL
GROUP BY symbol, trade_id
WINDOW ids AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY missing_trades > 0
