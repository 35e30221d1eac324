WITH ends AS (
    SELECT *, try_strptime(metric_value, '%Y-%m-%d %H:%M:%S.%g') AS ended
    FROM metric_writes
    WHERE metric_field = 'candle_end_time'
), delays AS (
    SELECT metric_key, epoch_ms(ended) AS window_end_ms, min(written_ms - epoch_ms(ended)) AS delay_ms
    FROM ends
    WHERE strftime(ended, '%Y-%m-%d %H:%M:%S.%g') = metric_value
    GROUP BY ALL
)
SELECT window_end_ms, count(*) AS candles, min(delay_ms) AS min_delay_ms,
    list(delay_ms ORDER BY delay_ms)[(candles + 1) // 2] AS median_delay_ms, max(delay_ms) AS max_delay_ms
FROM delays
GROUP BY window_end_ms
