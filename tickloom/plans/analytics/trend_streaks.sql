WITH marked AS (
    SELECT *, coalesce(lag(trend) OVER minutes = trend AND lag(window_end_ms) OVER minutes = window_start_ms, false)
        AS continues
    FROM {{minute_candles}}
    WINDOW minutes AS (PARTITION BY symbol ORDER BY window_start_ms)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY symbol ORDER BY window_start_ms) AS streak FROM marked
)
SELECT symbol, min(window_start_ms) AS start_ms, max(window_end_ms) AS end_ms, trend, count(*) AS candles,
    arg_min(open_1m, window_start_ms) AS open_price, arg_max(close_1m, window_start_ms) AS close_price,
    sum(volume_1m_tumble) AS volume
FROM numbered
WHERE trend != 'Pending'
GROUP BY symbol, trend, streak
