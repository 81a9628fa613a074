-- All columns but row_id, which may be any distinct numbers.
SELECT client_ip, datetime, method, request, status_code, size, referrer, user_agent
FROM raw_from_lines
WHERE origin = 'file'
