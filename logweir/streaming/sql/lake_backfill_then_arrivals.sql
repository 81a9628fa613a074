SELECT strftime(ts, '%m/%d/%Y %H') AS day_hour, sum(copies)::BIGINT AS raw_rows,
    count(ts) AS cleansed_rows, count(ts) AS curated_rows,
    count(DISTINCT [client_ip]) FILTER (ts IS NOT NULL) AS device_rows,
    count(DISTINCT client_ip) FILTER (ts IS NOT NULL) AS no_of_clients,
    count(ts) FILTER (method = 'GET') AS no_get,
    count(ts) FILTER (method = 'POST') AS no_post,
    count(ts) FILTER (method = 'HEAD') AS no_head
FROM (
    SELECT ts, client_ip, datetime, method, request, status_code, size, referrer, user_agent, count(*) AS copies
    FROM raw_from_lines
    GROUP BY ALL)
GROUP BY day_hour
