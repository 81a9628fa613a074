SELECT log_date, row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, path)::INTEGER AS place, path,
    count(*) AS requests, count(DISTINCT client_ip) AS clients
FROM timed_requests
WHERE path <> ''
GROUP BY log_date, path
QUALIFY place <= 20
