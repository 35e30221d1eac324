SELECT delay_ms, count(event_time) AS records,
    count(*) FILTER (event_time < frontier_ms - delay_ms) AS late_records,
    count(*) FILTER (window_end_ms <= frontier_ms - delay_ms) AS lost_records,
    count(DISTINCT (symbol, window_end_ms)) FILTER (window_end_ms <= frontier_ms - delay_ms) AS candles_affected
FROM (SELECT unnest([0, 1000, 3000, 10000, 60000, 300000])::BIGINT AS delay_ms)
LEFT JOIN {{record_frontiers}} ON true
GROUP BY delay_ms
