WITH members AS (
    SELECT frame_id, received_ms, coalesce(kind, '(none)') AS kind, member.key AS json_key, member.type AS type
    FROM (SELECT * FROM {{parsed_frames}} WHERE outcome != 'bad_json') AS frames,
        json_each(if(json_valid(frame_text), frame_text, NULL)) AS member
    QUALIFY row_number() OVER (PARTITION BY frame_id, member.key ORDER BY member.id DESC) = 1
)
SELECT kind, json_key,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS frames, min(received_ms) AS first_ms, max(received_ms) AS last_ms
FROM members
GROUP BY ALL
