-- Every stored field, with whether it is one of the 14 and whether its text fits its type.
SELECT *,
    metric_field IN ('trade_count', 'event_time') AS is_integer,
    metric_field IN (
        'volume', 'global_vwap', 'vwap_1m', 'volume_1m', 'volatility_1m', 'spread_1m',
        'open_1m', 'high_1m', 'low_1m', 'close_1m', 'volume_1m_tumble'
    ) AS is_decimal,
    is_integer OR is_decimal OR metric_field = 'candle_end_time' AS is_known,
    CASE
        WHEN is_integer THEN NOT regexp_full_match(metric_value, ' *[+-]?\d+ *')
            OR try_cast(metric_value AS BIGINT) IS NULL
        WHEN is_decimal THEN NOT regexp_full_match(metric_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            OR NOT coalesce(isfinite(try_cast(metric_value AS DOUBLE)), false)
        ELSE false
    END AS is_malformed
FROM {{metric_store_upsert}}
