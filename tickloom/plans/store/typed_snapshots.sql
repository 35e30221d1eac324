SELECT regexp_replace(metric_key, '_volume_agg$', '') AS symbol, * EXCLUDE (metric_key, is_readable)
FROM {{key_snapshots}}
WHERE is_readable AND ends_with(metric_key, '_volume_agg')
