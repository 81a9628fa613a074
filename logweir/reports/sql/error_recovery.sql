SELECT e.row_id, e.client_ip, e.request, a.row_id AS recovery_row_id, date_diff('second', e.ts, a.ts) AS wait_seconds
FROM (FROM client_requests WHERE status_code BETWEEN 500 AND 599 AND request IS NOT NULL) e
LEFT JOIN (FROM client_requests WHERE status_code BETWEEN 200 AND 399) a
    ON a.client_ip = e.client_ip AND a.request = e.request AND a.ts > e.ts AND a.ts <= e.ts + INTERVAL 3600 SECOND
QUALIFY row_number() OVER (PARTITION BY e.row_id ORDER BY a.ts, a.row_id) = 1
