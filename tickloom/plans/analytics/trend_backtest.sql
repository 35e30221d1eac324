WITH priced AS (
    SELECT * FROM {{timed_trades}} WHERE price > 0
), signals AS (
    SELECT symbol, minute_ms + 63000 AS signal_ms,
        last(price ORDER BY event_time, trade_id NULLS FIRST, price)
            >= first(price ORDER BY event_time, trade_id NULLS FIRST, price) AS is_bullish
    FROM priced
    GROUP BY symbol, minute_ms
), instants AS (
    SELECT symbol, event_time, first(price ORDER BY trade_id NULLS FIRST, price) AS price FROM priced GROUP BY ALL
), fills AS (
    SELECT signals.symbol, event_time, price, arg_max(is_bullish, signal_ms) AS is_bullish
    FROM signals ASOF JOIN instants ON signals.symbol = instants.symbol AND signal_ms <= event_time
    GROUP BY ALL
), orders AS (
    SELECT * FROM fills QUALIFY is_bullish != lag(is_bullish, 1, false) OVER (PARTITION BY symbol ORDER BY event_time)
), trips AS (
    SELECT symbol, event_time AS entry_ms, price AS entry_price,
        lead(event_time) OVER in_order AS exit_ms, lead(price) OVER in_order AS exit_price
    FROM orders
    WINDOW in_order AS (PARTITION BY symbol ORDER BY event_time)
    QUALIFY is_bullish
)
SELECT *, exit_price / entry_price AS price_ratio,
    product(coalesce(exit_price / entry_price, 1)) OVER (PARTITION BY symbol ORDER BY entry_ms) AS equity
FROM trips
