WITH counted AS (
    SELECT log_date, hour(ts) AS hour_no, count(*) AS n FROM timed_requests GROUP BY ALL
),
every_hour AS (
    SELECT log_date, hour_no, coalesce(n, 0) AS requests
    FROM (SELECT log_date, unnest(range(24)) AS hour_no FROM (SELECT DISTINCT log_date FROM counted))
    LEFT JOIN counted USING (log_date, hour_no)
),
compared AS (
    SELECT strftime(h.log_date + to_hours(h.hour_no), '%m/%d/%Y %H') AS day_hour, h.requests,
        CASE WHEN count(earlier.requests) >= 3 THEN median(earlier.requests::DOUBLE) END AS baseline
    FROM every_hour h
    LEFT JOIN every_hour earlier ON earlier.hour_no = h.hour_no AND h.log_date - earlier.log_date BETWEEN 1 AND 7
    GROUP BY h.log_date, h.hour_no, h.requests
)
SELECT *,
    CASE WHEN baseline IS NULL THEN NULL WHEN requests > 3 * baseline THEN 'spike'
        WHEN 3 * requests < baseline THEN 'drop' ELSE 'normal' END AS verdict
FROM compared
