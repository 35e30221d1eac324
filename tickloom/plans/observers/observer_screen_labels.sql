WITH snapshots AS {{observer_dashboard}}
SELECT * EXCLUDE (poll_ms, offset_ms, state, latency_ms, idle_sec, band),
    format('{:,} ms', latency_ms) AS latency,
    band,
    if(state = 'Idle', format('Idle: {:.1f}s', idle_sec), state) AS state,
    format('{}{:,} ms', if(offset_ms < 0, '-', '+'), abs(offset_ms)) AS clock_offset,
    strftime(make_timestamp(poll_ms * 1000), '%Y-%m-%d %H:%M:%S') AS polled_at
FROM {{snapshot_labels}}
