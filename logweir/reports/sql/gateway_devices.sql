SELECT log_date, gateway, sum(requests)::BIGINT AS requests, count(*) AS devices,
    first(device ORDER BY requests DESC, device) AS top_device, max(requests) AS top_requests
FROM (
    SELECT ts::DATE AS log_date, f[1] AS gateway, trim(string_split(f[11], ',')[1], ' ') AS device,
        count(DISTINCT line) AS requests
    FROM parsed_lines
    WHERE origin = 'file' AND ts IS NOT NULL AND gateway IS NOT NULL AND device NOT IN ('', '-')
    GROUP BY ALL)
GROUP BY log_date, gateway
