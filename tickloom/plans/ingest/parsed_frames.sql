-- Every frame with its kind, its trade columns and its outcome.
WITH objects AS (
    SELECT *, CASE WHEN try(json_type(frame_text)) = 'OBJECT' THEN frame_text END AS j FROM raw_frames
), fields AS (
    SELECT *,
        CASE WHEN json_type(j, '$.e') = 'VARCHAR' THEN j ->> '$.e' END AS kind,
        CASE WHEN json_type(j, '$.E') LIKE '%BIGINT' THEN try_cast(j ->> '$.E' AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.s') = 'VARCHAR' THEN j ->> '$.s' END AS symbol,
        CASE WHEN json_type(j, '$.t') LIKE '%BIGINT' THEN try_cast(j ->> '$.t' AS BIGINT) END AS trade_id,
        CASE WHEN json_type(j, '$.T') LIKE '%BIGINT' THEN try_cast(j ->> '$.T' AS BIGINT) END AS trade_time,
        CASE WHEN json_type(j, '$.m') = 'BOOLEAN' THEN (j ->> '$.m') = 'true' END AS is_buyer_maker,
        list_transform(
            [coalesce(j ->> '$.p', '0'), coalesce(j ->> '$.q', '0')],
            lambda x: CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END
        ) AS amounts
    FROM objects
)
SELECT * EXCLUDE (j, amounts), amounts[1] AS price, amounts[2] AS quantity,
    CASE
        WHEN j IS NULL THEN 'bad_json'
        WHEN kind IS DISTINCT FROM 'trade' THEN 'skipped'
        WHEN price IS NULL OR quantity IS NULL THEN 'bad_number'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN event_time IS NULL THEN 'no_event_time'
        ELSE 'accepted'
    END AS outcome
FROM fields
