WITH sides AS (
    SELECT symbol, trade_id, event_time, price, quantity, true AS is_frame FROM {{frame_publish_stream}}
    UNION ALL
    SELECT symbol, trade_id, event_time, price, quantity, false FROM {{valid_records}}
), spans AS (
    SELECT min(event_time) AS first_ms, max(event_time) AS last_ms
    FROM sides
    WHERE trade_id IS NOT NULL
    GROUP BY is_frame
), compared AS (
    SELECT symbol, trade_id, count(*) FILTER (is_frame) AS frame_rows, count(*) FILTER (NOT is_frame) AS record_rows,
        list_sort(list(DISTINCT (event_time, price, quantity)) FILTER (is_frame)) AS received,
        list_sort(list(DISTINCT (event_time, price, quantity)) FILTER (NOT is_frame)) AS published
    FROM sides
    WHERE trade_id IS NOT NULL AND (SELECT count(*) FROM spans) = 2
    GROUP BY symbol, trade_id
    HAVING bool_or(event_time BETWEEN (SELECT max(first_ms) FROM spans) AND (SELECT min(last_ms) FROM spans))
)
SELECT symbol, trade_id, frame_rows, record_rows,
    CASE
        WHEN record_rows = 0 THEN 'not_published'
        WHEN frame_rows = 0 THEN 'no_frame'
        WHEN received != published THEN 'altered'
        WHEN frame_rows != record_rows THEN 'count_differs'
        ELSE 'matched'
    END AS status
FROM compared
