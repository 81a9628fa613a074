WITH marked AS (
    SELECT client_ip, ts, ts > lag(ts) OVER (PARTITION BY client_ip ORDER BY ts) + INTERVAL 1800 SECOND AS after_pause
    FROM distinct_requests
    WHERE origin = 'topic' AND client_ip IS NOT NULL
)
SELECT client_ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY client_ip ORDER BY ts) AS session_no FROM marked)
GROUP BY client_ip, session_no
