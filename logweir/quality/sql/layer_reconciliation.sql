WITH requests AS (
    SELECT * EXCLUDE (row_id), count(*) AS copies FROM stored_raw GROUP BY ALL
)
SELECT ts::DATE AS log_date, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS duplicate_rows,
    count(*) - count(ts) AS rejected_rows, count(ts) AS cleansed_rows,
    count(ts) FILTER (method IN ('GET', 'POST', 'HEAD')) AS counted_requests,
    count(DISTINCT (hour(ts), client_ip)) FILTER (ts IS NOT NULL) AS device_rows
FROM requests
GROUP BY log_date
