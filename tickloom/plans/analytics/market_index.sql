WITH cash AS (
    SELECT * FROM {{timed_trades}}
    WHERE price > 0 AND quantity > 0 AND symbol IN (SELECT symbol FROM markets WHERE quote_asset = 'DENQ')
), closes AS (
    SELECT symbol, minute_ms, last(price ORDER BY event_time, trade_id NULLS FIRST, price) AS price FROM cash GROUP BY ALL
), members AS (
    SELECT symbol, hour_ms + 3600000 AS hour_ms, sum(price * quantity) AS turnover,
        last(price ORDER BY event_time, trade_id NULLS FIRST, price) AS base
    FROM cash
    GROUP BY ALL
), grid AS (
    SELECT * FROM members JOIN (SELECT DISTINCT hour_ms, minute_ms FROM cash) USING (hour_ms)
), by_minute AS (
    SELECT hour_ms, grid.minute_ms, count(*) AS members, count(*) FILTER (price / base > 1) AS advancing,
        count(*) FILTER (price / base < 1) AS declining, weighted_avg(price / base, turnover) AS growth
    FROM grid ASOF JOIN closes ON grid.symbol = closes.symbol AND grid.minute_ms >= closes.minute_ms
    GROUP BY ALL
), by_hour AS (
    SELECT hour_ms, arg_max(growth, minute_ms) AS growth FROM by_minute GROUP BY ALL
)
SELECT minute_ms AS window_start_ms, members, advancing, declining,
    100 * growth * (SELECT coalesce(product(growth), 1) FROM by_hour WHERE hour_ms < by_minute.hour_ms) AS index_level
FROM by_minute
