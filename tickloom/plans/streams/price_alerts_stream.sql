WITH counted AS (
    SELECT * FROM {{timed_trades}} WHERE price > 0 AND quantity > 0
), minutes AS (
    SELECT symbol, minute_ms + 60000 AS minute_ms, sum(price * quantity) / sum(quantity) AS reference_vwap
    FROM counted
    GROUP BY ALL
)
SELECT symbol, trade_id, event_time, price, reference_vwap, price / reference_vwap AS price_ratio
FROM counted JOIN minutes USING (symbol, minute_ms)
WHERE minute_ms <= (SELECT max(event_time) - 3000 FROM counted) AND round(price_ratio, 9) NOT BETWEEN 0.99 AND 1.01
