-- All columns but row_id, which may be any distinct numbers.
SELECT * EXCLUDE (origin) FROM cleansed_requests WHERE origin = 'table'
