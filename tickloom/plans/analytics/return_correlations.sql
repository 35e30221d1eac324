WITH moves AS {{minute_returns}}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_minutes,
    if(abs(corr(a.log_return, b.log_return)) < 1e-6, 0, corr(a.log_return, b.log_return)) AS correlation
FROM moves AS a JOIN moves AS b ON a.window_start_ms = b.window_start_ms AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING common_minutes >= 10 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
