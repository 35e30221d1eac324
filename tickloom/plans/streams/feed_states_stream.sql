SELECT * FROM {{feed_states}}
