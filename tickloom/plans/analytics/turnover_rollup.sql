WITH listed AS (
    SELECT *, strftime(make_timestamp(event_time * 1000), '%Y-%m-%d') AS day,
        unnest(['market', 'day', 'total']) AS grain
    FROM {{timed_trades}} JOIN markets USING (symbol)
)
SELECT grain, quote_asset, if(grain = 'total', '*', day) AS trade_date,
    if(grain = 'market', base_asset, '*') AS base_asset,
    sum(price * quantity) AS turnover, count(trade_id) AS trade_count, count(DISTINCT symbol) AS symbols
FROM listed
GROUP BY 1, 2, 3, 4
