SELECT symbol, slide_ms - 5000 * i AS window_start_ms, slide_ms - 5000 * i + 60000 AS window_end_ms,
    sum(price * quantity) / nullif(sum(quantity), 0) AS vwap_1m, sum(quantity) AS volume_1m,
    if(max(price) = min(price), 0, stddev_samp(price)) AS volatility_1m, max(price) - min(price) AS spread_1m
FROM (SELECT *, unnest(range(12)) AS i FROM {{timed_trades}})
GROUP BY ALL
