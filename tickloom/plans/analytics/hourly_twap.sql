WITH ordered AS (
    SELECT *, least(lead(event_time) OVER history, hour_ms + 3600000) - event_time AS held_ms,
        if(lag(hour_ms) OVER history < hour_ms, event_time - hour_ms, 0) AS inherited_ms,
        lag(price, 1, 0) OVER history AS inherited_price
    FROM {{timed_trades}}
    WHERE price > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY event_time, trade_id NULLS FIRST, price)
)
SELECT symbol, hour_ms, sum(held_ms + inherited_ms)::BIGINT AS covered_ms,
    sum(price * held_ms + inherited_price * inherited_ms) / covered_ms AS twap,
    sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM ordered
GROUP BY symbol, hour_ms
