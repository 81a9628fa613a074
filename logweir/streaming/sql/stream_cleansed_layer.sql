SELECT * EXCLUDE (origin) FROM cleansed_requests WHERE origin = 'topic'
