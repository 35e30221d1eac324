WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS gap_ms
    FROM {{timed_trades}}
), bursts AS (
    SELECT *, count(*) FILTER (gap_ms > 5000) OVER (PARTITION BY symbol ORDER BY event_time) AS burst FROM gaps
)
SELECT symbol, min(event_time) AS first_ms, max(event_time) AS last_ms, count(*) AS trade_rows,
    sum(quantity) AS volume, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM bursts
GROUP BY symbol, burst
HAVING last_ms + 5000 <= (SELECT max(event_time) - 3000 FROM trades)
