WITH keys AS (
    SELECT metric_key, (14 - count(*) FILTER (is_known))::INT AS missing_fields,
        (count(*) FILTER (NOT is_known))::INT AS unknown_fields,
        (count(*) FILTER (is_malformed))::INT AS malformed_fields,
        list(try_cast(metric_value AS DOUBLE) ORDER BY metric_field)
            FILTER (metric_field IN ('close_1m', 'high_1m', 'low_1m', 'open_1m') AND NOT is_malformed) AS p,
        (SELECT max(written_ms) FROM metric_writes) - min(written_ms) AS oldest_age_ms,
        (SELECT max(written_ms) FROM metric_writes) - max(written_ms) AS newest_age_ms
    FROM {{parsed_fields}}
    GROUP BY metric_key
)
SELECT metric_key, missing_fields, unknown_fields, malformed_fields,
    if(len(p) = 4, p[1] NOT BETWEEN p[3] AND p[2] OR p[4] NOT BETWEEN p[3] AND p[2], NULL) AS is_torn,
    oldest_age_ms, newest_age_ms
FROM keys
