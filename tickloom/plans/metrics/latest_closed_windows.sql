WITH sliding AS (
    SELECT * FROM {{sliding_metrics}}
    WHERE window_end_ms <= (SELECT max(event_time) - 3000 FROM trades)
    QUALIFY window_end_ms = max(window_end_ms) OVER (PARTITION BY symbol)
), candles AS (
    SELECT * FROM {{minute_candles}}
    WHERE is_closed
    QUALIFY window_end_ms = max(window_end_ms) OVER (PARTITION BY symbol)
)
SELECT symbol, sliding.window_end_ms AS sliding_end_ms, vwap_1m, volume_1m, volatility_1m, spread_1m,
    open_1m, high_1m, low_1m, close_1m, volume_1m_tumble, candle_end_time
FROM sliding LEFT JOIN candles USING (symbol)
