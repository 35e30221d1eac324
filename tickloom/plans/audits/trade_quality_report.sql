WITH different AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, trade_id) AS versions FROM (SELECT DISTINCT * FROM trades)
), cleaned AS (
    SELECT symbol, count(*) AS distinct_rows, count(DISTINCT trade_id) FILTER (versions > 1) AS conflicting_ids,
        sum(price * quantity) FILTER (event_time IS NOT NULL AND price > 0)
            / nullif(sum(quantity) FILTER (event_time IS NOT NULL AND price > 0), 0) AS clean_vwap
    FROM different
    GROUP BY symbol
)
SELECT symbol, symbol IN (SELECT symbol FROM markets) AS is_listed, count(*) AS trade_rows,
    count(*) FILTER (event_time IS NULL) AS no_event_time, count(*) FILTER (trade_id IS NULL) AS no_trade_id,
    count(*) FILTER (price = 0) AS zero_price, count(*) FILTER (quantity = 0) AS zero_quantity,
    count(*) - distinct_rows AS repeated_rows, conflicting_ids,
    sum(price * quantity) FILTER (event_time IS NOT NULL)
        / nullif(sum(quantity) FILTER (event_time IS NOT NULL), 0) AS raw_vwap,
    clean_vwap
FROM trades JOIN cleaned USING (symbol)
GROUP BY symbol, distinct_rows, conflicting_ids, clean_vwap
