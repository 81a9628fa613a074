SELECT regexp_replace(target, '[%,-]|\?=', '', 'g') AS request, count(*) AS targets, sum(n)::BIGINT AS lines,
    first(target ORDER BY n DESC, target) AS main_target
FROM (SELECT target, count(*) AS n FROM parsed_lines WHERE origin = 'file' GROUP BY target)
WHERE request <> ''
GROUP BY request
HAVING targets > 1
