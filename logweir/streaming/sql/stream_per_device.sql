SELECT * EXCLUDE (origin) FROM request_counts WHERE origin = 'topic'
