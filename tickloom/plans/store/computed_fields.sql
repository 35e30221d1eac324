-- Every field that the metrics of `trades` write, also those that they clear.
WITH metrics AS (
    SELECT * FROM {{cumulative_metrics}} LEFT JOIN {{latest_closed_windows}} USING (symbol)
), fields AS (
    SELECT symbol, unnest(
        [
            {'name': 'volume', 'text': NULL::VARCHAR, 'number': volume},
            ('trade_count', trade_count::VARCHAR, NULL),
            ('global_vwap', NULL, global_vwap),
            ('event_time', event_time::VARCHAR, NULL)
        ] || if(sliding_end_ms IS NULL, [], [
            {'name': 'vwap_1m', 'text': NULL::VARCHAR, 'number': vwap_1m},
            ('volume_1m', NULL, volume_1m),
            ('volatility_1m', NULL, volatility_1m),
            ('spread_1m', NULL, spread_1m)
        ]) || if(candle_end_time IS NULL, [], [
            {'name': 'open_1m', 'text': NULL::VARCHAR, 'number': open_1m},
            ('high_1m', NULL, high_1m),
            ('low_1m', NULL, low_1m),
            ('close_1m', NULL, close_1m),
            ('volume_1m_tumble', NULL, volume_1m_tumble),
            ('candle_end_time', candle_end_time, NULL)
        ])
    ) AS field
    FROM metrics
)
SELECT symbol || '_volume_agg' AS metric_key, field.name AS metric_field,
    field.text AS text_value, field.number AS number_value
FROM fields
