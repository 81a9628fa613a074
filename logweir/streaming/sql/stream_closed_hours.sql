SELECT hour_start AS utc_hour, count(DISTINCT client_ip) AS no_of_clients,
    count(*) FILTER (method = 'GET') AS no_get, count(*) FILTER (method = 'POST') AS no_post,
    count(*) FILTER (method = 'HEAD') AS no_head
FROM (SELECT *, max(instant) OVER () AS latest FROM topic_requests WHERE on_time)
WHERE hour_start + INTERVAL 2 HOUR <= latest
GROUP BY hour_start
