WITH falls AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY event_time, trade_id NULLS FIRST, price) AS peak_price
    FROM {{timed_trades}}
    WHERE price > 0
)
SELECT symbol, min(event_time) OVER (PARTITION BY symbol, peak_price) AS peak_ms, peak_price,
    event_time AS trough_ms, price AS trough_price, 1 - price / peak_price AS drawdown
FROM falls
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol ORDER BY round(drawdown, 12) DESC, event_time, trade_id NULLS FIRST, price
)
