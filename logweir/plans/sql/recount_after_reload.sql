SELECT day_hour, count(DISTINCT nullif(client_ip, '')) AS no_of_clients,
    count(*) FILTER (method = 'GET') AS no_get,
    count(*) FILTER (method = 'POST') AS no_post,
    count(*) FILTER (method = 'HEAD') AS no_head
FROM details
WHERE ts IS NOT NULL
    AND (origin = 'delivered' OR day_hour[1:10] NOT IN (SELECT day_hour[1:10] FROM delivered_counts))
GROUP BY ALL
