SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS copies,
    client_ip, datetime, method, request
FROM stored_raw
GROUP BY client_ip, datetime, method, request, status_code, size, referrer, user_agent
HAVING copies > 1
