SELECT symbol, event_time, sum(sum(quantity)) OVER so_far AS volume,
    (sum(count(trade_id)) OVER so_far)::BIGINT AS trade_count,
    sum(sum(price * quantity)) OVER so_far / nullif(volume, 0) AS global_vwap
FROM {{timed_trades}}
GROUP BY symbol, event_time
WINDOW so_far AS (PARTITION BY symbol ORDER BY event_time)
