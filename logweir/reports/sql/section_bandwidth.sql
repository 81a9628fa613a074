SELECT *, sum(total_bytes) OVER (PARTITION BY section ORDER BY log_date)::BIGINT AS running_bytes
FROM (
    SELECT log_date, section, count(*) AS requests, count(*) - count(bytes) AS unsized,
        coalesce(sum(bytes), 0)::BIGINT AS total_bytes
    FROM timed_requests
    GROUP BY log_date, section)
