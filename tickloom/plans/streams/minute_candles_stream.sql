SELECT * EXCLUDE (window_start_ms, trend, is_closed) FROM {{minute_candles}} WHERE is_closed
