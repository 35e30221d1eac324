-- One typed row per key of the store.
WITH hashes AS (
    SELECT metric_key, NOT bool_or(is_malformed) AS is_readable,
        map_from_entries(list((metric_field, metric_value)) FILTER (NOT is_malformed)) AS f
    FROM {{parsed_fields}}
    GROUP BY metric_key
)
SELECT metric_key, is_readable,
    coalesce(f['volume']::DOUBLE, 0) AS volume,
    coalesce(f['trade_count']::BIGINT, 0) AS trade_count,
    coalesce(f['global_vwap']::DOUBLE, 0) AS global_vwap,
    coalesce(f['event_time']::BIGINT, 0) AS event_time,
    coalesce(f['vwap_1m']::DOUBLE, 0) AS vwap_1m,
    coalesce(f['volume_1m']::DOUBLE, 0) AS volume_1m,
    coalesce(f['volatility_1m']::DOUBLE, 0) AS volatility_1m,
    coalesce(f['spread_1m']::DOUBLE, 0) AS spread_1m,
    coalesce(f['open_1m']::DOUBLE, 0) AS open_1m,
    coalesce(f['high_1m']::DOUBLE, 0) AS high_1m,
    coalesce(f['low_1m']::DOUBLE, 0) AS low_1m,
    coalesce(f['close_1m']::DOUBLE, 0) AS close_1m,
    coalesce(f['volume_1m_tumble']::DOUBLE, 0) AS volume_1m_tumble,
    coalesce(f['candle_end_time'], 'N/A') AS candle_end_time,
    CASE WHEN open_1m = 0 THEN 'Pending' WHEN close_1m >= open_1m THEN 'Bullish' ELSE 'Bearish' END AS trend
FROM hashes
