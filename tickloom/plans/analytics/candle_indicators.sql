WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start_ms) AS n FROM {{minute_closes}}
), smoothed AS (
    SELECT *, close_1m AS ema_12, close_1m AS ema_26, 0::DOUBLE AS gain, 0::DOUBLE AS loss FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.*, ema_12 + (c.close_1m - ema_12) * 2 / 13, ema_26 + (c.close_1m - ema_26) * 2 / 27,
        gain + (greatest(c.close_1m - s.close_1m, 0) - gain) / 14,
        loss + (greatest(s.close_1m - c.close_1m, 0) - loss) / 14
    FROM smoothed AS s JOIN numbered AS c ON c.symbol = s.symbol AND c.n = s.n + 1
)
SELECT symbol, window_start_ms, close_1m, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM smoothed
