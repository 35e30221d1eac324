SELECT symbol, count(*) AS readings,
    list(latency_ms ORDER BY latency_ms)[(readings * 50 + 99) // 100] AS p50_ms,
    list(latency_ms ORDER BY latency_ms)[(readings * 95 + 99) // 100] AS p95_ms,
    list(latency_ms ORDER BY latency_ms)[(readings * 99 + 99) // 100] AS p99_ms,
    max(latency_ms) AS max_ms,
    count(*) FILTER (latency_ms < 300) AS green,
    count(*) FILTER (latency_ms BETWEEN 300 AND 999) AS yellow,
    count(*) FILTER (latency_ms >= 1000) AS red,
    count(*) FILTER (latency_ms <= 200) / readings AS share_within_200
FROM {{poll_readings}}
WHERE is_reading
GROUP BY symbol
