SELECT client_ip, count(*) AS requests, max(recent) AS peak_requests, first(ts ORDER BY recent DESC, ts) AS peak_at,
    count(*) FILTER (recent > 30) AS over_limit
FROM (
    SELECT client_ip, ts,
        count(*) OVER (PARTITION BY client_ip ORDER BY ts RANGE INTERVAL 59 SECOND PRECEDING) AS recent
    FROM client_requests)
GROUP BY client_ip
