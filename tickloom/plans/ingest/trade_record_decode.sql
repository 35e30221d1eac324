SELECT * EXCLUDE (append_ms, is_valid), try(make_timestamp(event_time * 1000)) AS ts, is_valid
FROM {{decoded_records}}
