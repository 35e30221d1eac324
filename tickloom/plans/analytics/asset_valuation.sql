WITH RECURSIVE prices AS (
    SELECT hour_ms, symbol, base_asset, quote_asset, sum(price * quantity) / sum(quantity) AS price, count(*) AS n
    FROM {{timed_trades}} JOIN markets USING (symbol)
    WHERE price > 0 AND quantity > 0
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT hour_ms, symbol, n, unnest([base_asset, quote_asset]) AS asset,
        unnest([quote_asset, base_asset]) AS nearer, unnest([price, 1 / price]) AS rate
    FROM prices
), valued(hour_ms, asset, hops, via_symbol, cash_value) USING KEY (hour_ms, asset) AS (
    SELECT DISTINCT hour_ms, asset, 0, NULL::VARCHAR, 1::DOUBLE FROM links WHERE asset = 'DENQ'
    UNION ALL
    SELECT l.hour_ms, l.asset, v.hops + 1, l.symbol, l.rate * v.cash_value
    FROM links AS l
    JOIN valued AS v ON v.hour_ms = l.hour_ms AND v.asset = l.nearer
    ANTI JOIN recurring.valued AS known ON known.hour_ms = l.hour_ms AND known.asset = l.asset
    QUALIFY row_number() OVER (PARTITION BY l.hour_ms, l.asset ORDER BY l.n DESC, l.symbol) = 1
)
SELECT * FROM (SELECT DISTINCT hour_ms, asset FROM links) LEFT JOIN valued USING (hour_ms, asset)
