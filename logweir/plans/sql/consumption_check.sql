SELECT *
FROM cleansed_log_details
WHERE client_ip IN (
    SELECT client_ip FROM stored_counts WHERE ts IS NOT NULL ORDER BY ts, client_ip NULLS LAST LIMIT 10)
