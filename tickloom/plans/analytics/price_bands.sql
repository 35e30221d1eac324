SELECT *, avg(close_1m) OVER recent AS mean_20,
    mean_20 + 2 * stddev_samp(close_1m) OVER recent AS upper_band,
    mean_20 - 2 * stddev_samp(close_1m) OVER recent AS lower_band,
    CASE
        WHEN close_1m - upper_band > close_1m * 1e-9 THEN 'above'
        WHEN lower_band - close_1m > close_1m * 1e-9 THEN 'below'
        ELSE 'inside'
    END AS breakout
FROM {{minute_closes}}
WINDOW recent AS (PARTITION BY symbol ORDER BY window_start_ms ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
