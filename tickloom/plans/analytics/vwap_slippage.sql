SELECT t.symbol, trade_id, event_time, price, window_end_ms, vwap_1m, price / nullif(vwap_1m, 0) AS price_ratio
FROM {{timed_trades}} AS t
ASOF LEFT JOIN {{sliding_metrics}} AS w ON t.symbol = w.symbol AND event_time - 3000 >= window_end_ms
