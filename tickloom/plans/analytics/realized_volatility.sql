SELECT symbol, floor(window_start_ms / 3600000)::BIGINT * 3600000 AS hour_ms, count(*) AS return_count,
    sqrt(sum(log_return * log_return)) AS realized_volatility, max(abs(log_return)) AS max_abs_return
FROM {{minute_returns}}
GROUP BY ALL
