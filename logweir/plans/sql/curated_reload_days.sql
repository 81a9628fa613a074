WITH marked AS (
    SELECT *, bool_or(origin = 'delivered') OVER (PARTITION BY log_date) AS reloaded
    FROM details
    WHERE origin = 'stored' OR ts IS NOT NULL
)
SELECT log_date, reloaded, count(*) FILTER (origin = 'stored') AS rows_before,
    count(*) FILTER (reloaded = (origin = 'delivered')) AS rows_after,
    count(DISTINCT client_ip) FILTER (reloaded = (origin = 'delivered')) AS clients
FROM marked
GROUP BY log_date, reloaded
