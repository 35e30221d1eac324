WITH connections AS (
    SELECT collector_id, connection_id, min(received_ms) AS first_ms, max(received_ms) AS last_ms,
        count(*) AS frames, count(*) FILTER (outcome = 'accepted') AS accepted,
        count(*) FILTER (outcome = 'skipped') AS skipped, frames - accepted - skipped AS rejected
    FROM {{parsed_frames}}
    GROUP BY collector_id, connection_id
), followed AS (
    SELECT *, lead(first_ms) OVER (PARTITION BY collector_id ORDER BY first_ms, connection_id) AS next_ms
    FROM connections
)
SELECT * EXCLUDE (next_ms), if(next_ms < last_ms, 0, next_ms - last_ms) AS downtime_ms FROM followed
