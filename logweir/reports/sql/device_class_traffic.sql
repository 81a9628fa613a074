SELECT log_date,
    CASE
        WHEN coalesce(agent, '') IN ('', '-') THEN 'unknown'
        WHEN regexp_matches(agent, 'bot|spider|crawl') THEN 'crawler'
        WHEN contains(agent, 'tablet') THEN 'tablet'
        WHEN contains(agent, 'mobile') THEN 'phone'
        ELSE 'other'
    END AS device_class,
    count(*) AS requests, count(DISTINCT client_ip) AS no_of_clients, count(*) FILTER (method = 'GET') AS no_get,
    count(*) FILTER (method = 'POST') AS no_post, count(*) FILTER (method = 'HEAD') AS no_head
FROM (
    SELECT *, translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS agent
    FROM timed_requests)
GROUP BY log_date, device_class
