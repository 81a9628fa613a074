WITH page_views AS (
    SELECT lag(path) OVER visit AS from_path, path AS to_path, epoch(ts) - epoch(lag(ts) OVER visit) AS pause
    FROM client_requests
    WHERE status_code BETWEEN 200 AND 399 AND starts_with(path, '/')
        AND NOT starts_with(path, '/media/') AND NOT starts_with(path, '/assets/')
    WINDOW visit AS (PARTITION BY client_ip, user_agent ORDER BY ts, row_id)
)
SELECT from_path, to_path, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS from_share
FROM page_views
WHERE from_path <> to_path AND pause <= 1800
GROUP BY from_path, to_path
