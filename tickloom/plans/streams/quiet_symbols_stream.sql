SELECT symbol, event_time AS last_trade_ms,
    lead(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS resumed_ms
FROM (SELECT DISTINCT symbol, event_time FROM {{timed_trades}})
QUALIFY coalesce(resumed_ms, (SELECT max(event_time) - 3000 FROM trades)) - last_trade_ms > 60000
