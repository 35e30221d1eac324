WITH both_inputs AS (
    SELECT *, true AS is_archived FROM trades WHERE event_time IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (partition_no, record_offset, append_ms), false AS is_archived FROM {{valid_records}}
), versions AS (
    SELECT * EXCLUDE (is_archived), bool_or(is_archived) AS was_archived FROM both_inputs GROUP BY ALL
)
SELECT * EXCLUDE (was_archived),
    CASE
        WHEN was_archived THEN 'kept'
        WHEN trade_id IS NOT NULL AND bool_or(was_archived) OVER (PARTITION BY symbol, trade_id) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM versions
QUALIFY trade_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY symbol, trade_id
    ORDER BY event_time DESC, price DESC, quantity DESC, trade_time DESC NULLS LAST, is_buyer_maker DESC NULLS LAST
)
