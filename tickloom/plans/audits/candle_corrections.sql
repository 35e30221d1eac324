SELECT symbol, window_end_ms, count(*) FILTER (NOT is_live) AS lost_records,
    first(price ORDER BY event_time, trade_id NULLS FIRST, price) FILTER (is_live) AS live_open,
    max(price) FILTER (is_live) AS live_high,
    min(price) FILTER (is_live) AS live_low,
    last(price ORDER BY event_time, trade_id NULLS FIRST, price) FILTER (is_live) AS live_close,
    sum(quantity) FILTER (is_live) AS live_volume,
    first(price ORDER BY event_time, trade_id NULLS FIRST, price) AS final_open,
    max(price) AS final_high,
    min(price) AS final_low,
    last(price ORDER BY event_time, trade_id NULLS FIRST, price) AS final_close,
    sum(quantity) AS final_volume
FROM (SELECT *, coalesce(window_end_ms > frontier_ms - 3000, true) AS is_live FROM {{record_frontiers}})
GROUP BY symbol, window_end_ms
HAVING lost_records > 0
