SELECT day_hour, count(client_ip) AS no_of_clients,
    sum(no_get)::BIGINT AS no_get, sum(no_post)::BIGINT AS no_post, sum(no_head)::BIGINT AS no_head
FROM request_counts
WHERE origin = 'file'
GROUP BY day_hour
