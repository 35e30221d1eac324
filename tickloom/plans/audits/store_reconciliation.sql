WITH timed AS (
    SELECT *, max(event_time) OVER (PARTITION BY run_id) - 3000 AS watermark_ms
    FROM run_trades
    WHERE event_time IS NOT NULL
), totals AS (
    SELECT run_id, symbol, sum(quantity) AS volume, count(trade_id)::VARCHAR AS trade_count,
        sum(price * quantity) / nullif(sum(quantity), 0) AS global_vwap, max(event_time)::VARCHAR AS event_time
    FROM timed
    GROUP BY ALL
), windows AS (
    SELECT run_id, symbol, (floor(event_time / 5000)::BIGINT + step) * 5000 AS end_ms,
        sum(price * quantity) / nullif(sum(quantity), 0) AS vwap_1m, sum(quantity) AS volume_1m,
        if(max(price) > min(price), stddev_samp(price), 0) AS volatility_1m, max(price) - min(price) AS spread_1m,
        first(price ORDER BY event_time, trade_id NULLS FIRST, price) AS open_1m, max(price) AS high_1m,
        min(price) AS low_1m, last(price ORDER BY event_time, trade_id NULLS FIRST, price) AS close_1m
    FROM timed, range(1, 13) AS steps(step)
    WHERE end_ms <= watermark_ms
    GROUP BY ALL
), sliding AS (
    SELECT DISTINCT ON (run_id, symbol) run_id, symbol, vwap_1m, volume_1m, volatility_1m, spread_1m
    FROM windows
    ORDER BY end_ms DESC
), candles AS (
    SELECT DISTINCT ON (run_id, symbol) run_id, symbol, open_1m, high_1m, low_1m, close_1m,
        volume_1m AS volume_1m_tumble, strftime(epoch_ms(end_ms), '%Y-%m-%d %H:%M:%S.000') AS candle_end_time
    FROM windows
    WHERE end_ms % 60000 = 0
    ORDER BY end_ms DESC
), wide AS (
    SELECT *, symbol || '_volume_agg' AS metric_key
    FROM totals LEFT JOIN sliding USING (run_id, symbol) LEFT JOIN candles USING (run_id, symbol)
), expected AS (
    SELECT run_id, metric_key, metric_field, expected_text, NULL::DOUBLE AS expected_number
    FROM wide UNPIVOT (expected_text FOR metric_field IN (trade_count, event_time, candle_end_time))
    UNION ALL
    SELECT run_id, metric_key, metric_field, NULL, expected_number
    FROM wide UNPIVOT (expected_number FOR metric_field IN (
        volume, global_vwap, vwap_1m, volume_1m, volatility_1m, spread_1m,
        open_1m, high_1m, low_1m, close_1m, volume_1m_tumble
    ))
)
SELECT run_id, metric_key, metric_field, metric_value AS stored_value, expected_text, expected_number,
    CASE
        WHEN metric_value IS NULL THEN 'missing'
        WHEN expected_text IS NULL AND expected_number IS NULL THEN 'unexpected'
        WHEN metric_field = 'candle_end_time' THEN if(metric_value = expected_text, 'matched', 'differs')
        WHEN expected_number IS NULL THEN CASE
            WHEN NOT regexp_full_match(metric_value, ' *[+-]?\d+ *') OR try_cast(metric_value AS BIGINT) IS NULL
                THEN 'malformed'
            ELSE if(try_cast(metric_value AS BIGINT)::VARCHAR = expected_text, 'matched', 'differs')
        END
        WHEN NOT regexp_full_match(metric_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            OR NOT coalesce(isfinite(try_cast(metric_value AS DOUBLE)), false) THEN 'malformed'
        WHEN abs(try_cast(metric_value AS DOUBLE) - expected_number) <= abs(expected_number) * 1e-6 + 1e-12
            THEN 'matched'
        ELSE 'differs'
    END AS status
FROM expected FULL JOIN run_stores USING (run_id, metric_key, metric_field)
