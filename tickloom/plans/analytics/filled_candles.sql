WITH followed AS (
    SELECT *, lead(window_start_ms) OVER (PARTITION BY symbol ORDER BY window_start_ms) AS next_ms
    FROM {{minute_candles}}
)
SELECT symbol, window_start_ms + 60000 * age AS window_start_ms, if(age = 0, open_1m, close_1m) AS open_1m,
    if(age = 0, high_1m, close_1m) AS high_1m, if(age = 0, low_1m, close_1m) AS low_1m, close_1m,
    if(age = 0, volume_1m_tumble, 0) AS volume_1m_tumble, age::INT AS age_minutes
FROM (SELECT *, unnest(range(61)) AS age FROM followed) AS aged
WHERE age = 0 OR aged.window_start_ms + 60000 * age < next_ms
