SELECT symbol AS record_key, * FROM {{trade_normalize}}
