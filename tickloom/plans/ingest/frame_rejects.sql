SELECT frame_id, collector_id, connection_id, received_ms, frame_text, outcome AS reason
FROM {{parsed_frames}}
WHERE outcome NOT IN ('accepted', 'skipped')
