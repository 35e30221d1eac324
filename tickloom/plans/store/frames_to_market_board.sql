WITH trades AS {{frame_publish_stream}}
SELECT symbol, volume, trade_count, coalesce(global_vwap, 0) AS global_vwap, event_time,
    coalesce(COLUMNS('^.*_1m.*$'), 0) AS '\0',
    coalesce(candle_end_time, 'N/A') AS candle_end_time,
    CASE WHEN coalesce(open_1m, 0) = 0 THEN 'Pending' WHEN close_1m >= open_1m THEN 'Bullish' ELSE 'Bearish' END
        AS trend
FROM {{cumulative_metrics}} LEFT JOIN {{latest_closed_windows}} USING (symbol)
