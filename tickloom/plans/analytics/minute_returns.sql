WITH closes AS {{minute_closes}}
SELECT later.symbol, later.window_start_ms, ln(later.close_1m / earlier.close_1m) AS log_return
FROM closes AS later JOIN closes AS earlier
    ON later.symbol = earlier.symbol AND later.window_start_ms = earlier.window_start_ms + 60000
