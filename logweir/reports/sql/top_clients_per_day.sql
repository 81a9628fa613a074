WITH clients AS (
    SELECT ts::DATE AS log_date, client_ip, sum(no_get + no_post + no_head)::BIGINT AS requests
    FROM stored_counts WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT log_date, row_number() OVER (PARTITION BY log_date ORDER BY requests DESC, client_ip)::INTEGER AS place,
    client_ip, requests, requests / nullif(day_requests, 0) AS day_share
FROM (SELECT *, sum(requests) OVER (PARTITION BY log_date) AS day_requests FROM clients)
WHERE client_ip IS NOT NULL AND requests > 0
QUALIFY place <= 10
