WITH referred AS (
    SELECT DISTINCT line, f[1] AS client_ip, nullif(string_split(target, '?')[1], '') AS landing,
        translate(regexp_extract(f[9], '://([^/?#:]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS host
    FROM parsed_lines
    WHERE origin = 'file'
)
SELECT host, count(*) AS requests, count(DISTINCT client_ip) AS clients,
    first(landing ORDER BY landings DESC, landing) FILTER (landing IS NOT NULL) AS top_landing
FROM (SELECT *, count(*) OVER (PARTITION BY host, landing) AS landings FROM referred)
WHERE host NOT IN ('', 'shop.example')
GROUP BY host
