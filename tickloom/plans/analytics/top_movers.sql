WITH hours AS (
    SELECT hour_ms, symbol,
        first(price ORDER BY event_time, trade_id NULLS FIRST, price) AS open_price,
        last(price ORDER BY event_time, trade_id NULLS FIRST, price) AS close_price,
        round(close_price / open_price, 9) AS price_ratio
    FROM {{timed_trades}}
    WHERE price > 0
    GROUP BY hour_ms, symbol
)
SELECT hour_ms, if(price_ratio > 1, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY hour_ms, side ORDER BY sign(1 - price_ratio) * price_ratio, symbol)::INT AS place,
    symbol, open_price, close_price, price_ratio
FROM hours
WHERE price_ratio != 1
QUALIFY place <= 10
