WITH counts AS (
    SELECT DISTINCT metric_key, written_ms, write_id, try_cast(metric_value AS BIGINT) AS n
    FROM metric_writes
    WHERE metric_field = 'trade_count' AND regexp_full_match(metric_value, ' *[+-]?\d+ *') AND n IS NOT NULL
), steps AS (
    SELECT *, lag(n) OVER (PARTITION BY metric_key ORDER BY written_ms, write_id) AS earlier FROM counts
)
SELECT metric_key, count(*) FILTER (n < earlier) AS resets, max(written_ms) FILTER (n < earlier) AS last_reset_ms,
    last(n ORDER BY written_ms, write_id) AS current_count,
    (current_count + coalesce(sum(earlier) FILTER (n < earlier), 0))::BIGINT AS lifetime_count
FROM steps
GROUP BY metric_key
