-- `snapshots` with the 14 metrics as display text.
SELECT * REPLACE (
    format('{:,.4f}', volume) AS volume,
    format('{:,}', trade_count) AS trade_count,
    format('{:,.2f}', global_vwap) AS global_vwap,
    CASE
        WHEN event_time > 0 THEN strftime(make_timestamp(event_time * 1000), '%Y-%m-%d %H:%M:%S.%g')
        WHEN event_time <= 0 THEN 'N/A'
    END AS event_time,
    format('{:,.2f}', vwap_1m) AS vwap_1m,
    format('{:,.4f}', volume_1m) AS volume_1m,
    format('{:,.4f}', volatility_1m) AS volatility_1m,
    format('{:,.2f}', spread_1m) AS spread_1m,
    format('{:,.2f}', open_1m) AS open_1m,
    format('{:,.2f}', high_1m) AS high_1m,
    format('{:,.2f}', low_1m) AS low_1m,
    format('{:,.2f}', close_1m) AS close_1m,
    format('{:,.4f}', volume_1m_tumble) AS volume_1m_tumble,
    CASE WHEN contains(candle_end_time, '.') AND contains(candle_end_time, ' ')
        THEN split_part(split_part(candle_end_time, ' ', 2), '.', 1) ELSE candle_end_time END AS candle_end_time
)
FROM snapshots
