SELECT * FROM {{computed_fields}} WHERE text_value IS NOT NULL OR number_value IS NOT NULL
