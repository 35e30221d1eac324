SELECT *, avg(volume) OVER recent AS baseline, count(*) OVER recent AS baseline_candles,
    volume / baseline AS volume_ratio
FROM (SELECT symbol, minute_ms AS window_start_ms, sum(quantity) AS volume FROM {{timed_trades}} GROUP BY ALL)
WINDOW recent AS (PARTITION BY symbol ORDER BY window_start_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_candles >= 5 AND baseline > 0 AND round(volume_ratio, 9) > 5
