SELECT msg_partition, msg_offset, client_ip, datetime, method, request, status_code, size, referrer, user_agent
FROM raw_from_lines
WHERE origin = 'topic'
