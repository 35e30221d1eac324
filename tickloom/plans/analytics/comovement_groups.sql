WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
    FROM {{return_correlations}}
    WHERE common_minutes >= 20 AND correlation >= 0.7
), reach AS (
    SELECT symbol, symbol AS member FROM {{timed_trades}} WHERE price > 0
    UNION
    SELECT symbol, there FROM reach JOIN edges ON here = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM edges WHERE here = symbol) AS links
FROM reach
GROUP BY symbol
