WITH RECURSIVE passes AS (
    SELECT 0 AS pass, symbol, hour_ms, price, quantity FROM {{timed_trades}}
    UNION ALL
    SELECT pass + 1, symbol, hour_ms, price, quantity
    FROM passes
    WHERE pass < 5
    WINDOW peers AS (PARTITION BY symbol, hour_ms)
    QUALIFY min(price) OVER peers = max(price) OVER peers
        OR round(abs(price - avg(price) OVER peers) / stddev_samp(price) OVER peers, 6) <= 3
), results AS (
    SELECT pass, symbol, hour_ms, count(*) AS kept_rows, min(price) AS low_price, max(price) AS high_price,
        sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
    FROM passes
    GROUP BY ALL
)
SELECT symbol, hour_ms, (count(DISTINCT kept_rows) OVER peers - 1)::INT AS rounds, kept_rows,
    max(kept_rows) OVER peers - kept_rows AS removed_rows, low_price, high_price, vwap
FROM results
WINDOW peers AS (PARTITION BY symbol, hour_ms)
QUALIFY pass = 5
