SELECT client_ip, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS requests,
    count(DISTINCT day_hour) AS active_hours, count(*) FILTER (status_code BETWEEN 400 AND 599) AS failed,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes, count(DISTINCT user_agent) AS agents,
    first(user_agent ORDER BY agent_requests DESC, user_agent) FILTER (user_agent IS NOT NULL) AS main_agent
FROM (SELECT *, count(*) OVER (PARTITION BY client_ip, user_agent) AS agent_requests FROM client_requests)
GROUP BY client_ip
