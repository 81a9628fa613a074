WITH visits AS (
    SELECT DISTINCT client_ip, log_date, min(log_date) OVER (PARTITION BY client_ip) AS first_date
    FROM client_requests
)
SELECT d.log_date, count(*) FILTER (v.log_date = d.log_date) AS day_clients,
    count(*) FILTER (v.first_date = d.log_date) AS new_clients, count(DISTINCT client_ip) AS week_clients
FROM (SELECT DISTINCT log_date FROM visits) d
JOIN visits v ON v.log_date BETWEEN d.log_date - 6 AND d.log_date
GROUP BY d.log_date
