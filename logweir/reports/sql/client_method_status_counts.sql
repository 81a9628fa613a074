SELECT client_ip, method, status_code, count(*) AS requests,
    count(*) FILTER (referer_present = 'Y') AS with_referrer,
    count(*) / sum(count(*)) OVER (PARTITION BY client_ip) AS client_share
FROM curated_log_details
GROUP BY client_ip, method, status_code
