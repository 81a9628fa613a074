SELECT (epoch(strptime(day_hour, '%m/%d/%Y %H')) / 3600)::BIGINT AS row_id, day_hour,
    count(DISTINCT client_ip) AS no_of_clients,
    sum(no_get)::BIGINT AS no_get, sum(no_post)::BIGINT AS no_post, sum(no_head)::BIGINT AS no_head
FROM delivered_counts
GROUP BY day_hour
