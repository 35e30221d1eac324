WITH levels AS (
    SELECT symbol, make_timestamp(event_time * 1000)::DATE AS trade_date,
        round(price / tick_size)::BIGINT // 10 * 10 AS level_ticks, count(*) AS trade_rows, sum(quantity) AS volume
    FROM {{timed_trades}} JOIN markets USING (symbol)
    WHERE price > 0 AND quantity > 0
    GROUP BY ALL
)
SELECT *, volume / sum(volume) OVER whole_day AS volume_share,
    sum(volume) OVER (whole_day ORDER BY level_ticks) / sum(volume) OVER whole_day AS cumulative_share
FROM levels
WINDOW whole_day AS (PARTITION BY symbol, trade_date)
