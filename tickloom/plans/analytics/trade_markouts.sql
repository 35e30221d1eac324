WITH funded AS (
    SELECT * FROM {{timed_trades}} WHERE price > 0 AND quantity > 0
), instants AS (
    SELECT symbol, event_time AS instant_ms, last(price ORDER BY trade_id NULLS FIRST, price) AS later_price
    FROM funded
    GROUP BY ALL
), measured AS (
    SELECT *, event_time + horizon_ms AS later_ms
    FROM funded, unnest([1000, 5000, 60000, 300000]::BIGINT[]) AS horizons(horizon_ms)
    WHERE is_buyer_maker IS NOT NULL AND later_ms <= (SELECT max(event_time) FROM funded)
), moves AS (
    SELECT measured.*, (later_price / price - 1) * if(is_buyer_maker, -1, 1) AS gain
    FROM measured ASOF JOIN instants ON measured.symbol = instants.symbol AND later_ms >= instant_ms
)
SELECT symbol, hour_ms, horizon_ms, count(*) AS trade_rows,
    count(*) FILTER (gain > 0) AS gaining_rows, count(*) FILTER (gain < 0) AS losing_rows,
    if(abs(weighted_avg(gain, quantity)) < 1e-8, 0, 10000 * weighted_avg(gain, quantity)) AS markout_bps
FROM moves
GROUP BY ALL
