SELECT date_trunc('hour', instant) AS utc_hour, count(*) AS requests, count(DISTINCT client_ip) AS no_of_clients,
    count(*) FILTER (method = 'GET') AS no_get, count(*) FILTER (method = 'POST') AS no_post,
    count(*) FILTER (method = 'HEAD') AS no_head
FROM (SELECT DISTINCT line, instant, f[1] AS client_ip, method FROM parsed_lines WHERE origin = 'file')
WHERE instant IS NOT NULL
GROUP BY utc_hour
