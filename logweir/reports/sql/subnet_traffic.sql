WITH addressed AS (
    SELECT *, list_transform(string_split(client_ip, '.'), lambda part: try_cast(part AS UTINYINT)) AS numbers,
        sum(no_get + no_post + no_head) OVER (PARTITION BY client_ip) AS client_requests
    FROM device_hour_history
)
SELECT array_to_string(numbers[1:3], '.') || '.0/24' AS subnet, count(DISTINCT client_ip) AS clients,
    count(DISTINCT day_hour) AS active_hours,
    sum(no_get)::BIGINT AS no_get, sum(no_post)::BIGINT AS no_post, sum(no_head)::BIGINT AS no_head,
    first(client_ip ORDER BY client_requests DESC, numbers[4]) AS top_client
FROM addressed
WHERE len(numbers) = 4 AND list_count(numbers) = 4 AND array_to_string(numbers, '.') = client_ip
GROUP BY subnet
