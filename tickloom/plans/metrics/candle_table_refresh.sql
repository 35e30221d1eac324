WITH archived AS (
    SELECT *, false AS is_new FROM trades WHERE event_time IS NOT NULL
), counted AS (
    SELECT * FROM archived
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM {{valid_records}} ANTI JOIN archived USING (symbol, trade_id)
)
SELECT symbol, floor(event_time / 60000)::BIGINT * 60000 + 60000 AS window_end_ms,
    first(price ORDER BY event_time, trade_id NULLS FIRST, price) AS open_1m,
    max(price) AS high_1m,
    min(price) AS low_1m,
    last(price ORDER BY event_time, trade_id NULLS FIRST, price) AS close_1m,
    sum(quantity) AS volume_1m_tumble,
    count(*) AS trade_rows,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action
FROM counted
GROUP BY 1, 2
