WITH prices AS (
    SELECT symbol, base_asset, quote_asset, minute_ms, sum(price * quantity) / sum(quantity) AS price
    FROM {{timed_trades}} JOIN markets USING (symbol)
    WHERE price > 0 AND quantity > 0
    GROUP BY ALL
)
SELECT x.symbol, x.minute_ms AS window_start_ms, x.price AS direct_price, b.price / q.price AS implied_price,
    direct_price / implied_price AS price_ratio
FROM prices AS x
JOIN prices AS b ON b.minute_ms = x.minute_ms AND b.base_asset = x.base_asset AND b.quote_asset = 'DENQ'
JOIN prices AS q ON q.minute_ms = x.minute_ms AND q.base_asset = x.quote_asset AND q.quote_asset = 'DENQ'
