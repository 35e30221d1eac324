SELECT * EXCLUDE (is_valid) FROM {{decoded_records}} WHERE is_valid
