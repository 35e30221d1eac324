WITH minutes AS (
    SELECT symbol, minute_ms AS window_start_ms,
        coalesce(sum(quantity) FILTER (NOT is_buyer_maker), 0) AS buy_volume,
        coalesce(sum(quantity) FILTER (is_buyer_maker), 0) AS sell_volume,
        coalesce(sum(quantity) FILTER (is_buyer_maker IS NULL), 0) AS unknown_volume
    FROM {{timed_trades}}
    GROUP BY ALL
)
SELECT *, buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share,
    sum(buy_volume) OVER so_far / nullif(sum(buy_volume + sell_volume) OVER so_far, 0) AS running_buy_share
FROM minutes
WINDOW so_far AS (PARTITION BY symbol ORDER BY window_start_ms)
