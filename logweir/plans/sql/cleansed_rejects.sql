SELECT min(row_id) AS row_id, client_ip, datetime, method, request, status_code, size, referrer, user_agent,
    'bad_time' AS reason
FROM stored_raw
WHERE ts IS NULL
GROUP BY ALL
