-- A record counts in the windows that the deliveries before its own had left open.
WITH delivered AS (
    SELECT *, 8 * (append_ms - min(append_ms) OVER ()) // (max(append_ms) OVER () - min(append_ms) OVER () + 1)
        AS delivery
    FROM {{valid_records}}
), judged AS (
    SELECT *, max(event_time) OVER () - 3000 AS final_watermark,
        max(event_time) OVER (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark
    FROM delivered
)
SELECT symbol, window_end_ms, count(*) AS trade_rows, sum(quantity) AS volume_1m
FROM (SELECT *, (floor(event_time / 5000)::BIGINT + unnest(range(1, 13))) * 5000 AS window_end_ms FROM judged)
WHERE (watermark IS NULL OR window_end_ms > watermark) AND window_end_ms <= final_watermark
GROUP BY ALL
