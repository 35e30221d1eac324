SELECT frame_id, kind, outcome FROM {{parsed_frames}}
