SELECT partition_no, record_offset, symbol, event_time, frontier_ms - 3000 - event_time AS late_ms,
    len(list_filter(range(1, 13), lambda i: (floor(event_time / 5000) + i) * 5000 <= frontier_ms - 3000))::INT
        AS sliding_windows_missed,
    window_end_ms <= frontier_ms - 3000 AS candle_missed
FROM {{record_frontiers}}
WHERE event_time < frontier_ms - 3000
