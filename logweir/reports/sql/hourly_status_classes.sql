SELECT day_hour, count(*) AS requests,
    count(*) FILTER (status_code BETWEEN 200 AND 299) AS no_2xx,
    count(*) FILTER (status_code BETWEEN 300 AND 399) AS no_3xx,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS no_4xx,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS no_5xx,
    count(*) FILTER (status_code IS NULL OR status_code NOT BETWEEN 200 AND 599) AS no_other,
    no_5xx / requests AS error_rate,
    count(DISTINCT client_ip) FILTER (status_code BETWEEN 500 AND 599) AS clients_hit
FROM timed_requests
GROUP BY day_hour
