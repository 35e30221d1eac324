SELECT symbol, sum(quantity) AS volume, count(trade_id) AS trade_count,
    sum(price * quantity) / nullif(sum(quantity), 0) AS global_vwap, max(event_time) AS event_time
FROM {{timed_trades}}
GROUP BY symbol
