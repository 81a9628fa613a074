WITH line_counts AS (
    SELECT source_file, count(*) AS lines FROM access_lines GROUP BY ALL
),
raw_counts AS (
    SELECT source_file, count(*) AS parsed, count(*) FILTER (ts IS NULL) AS untimed
    FROM raw_from_lines WHERE origin = 'file' GROUP BY ALL
),
first_sightings AS (
    SELECT min(source_file) AS source_file
    FROM raw_from_lines
    WHERE origin = 'file' AND ts IS NOT NULL
    GROUP BY client_ip, datetime, method, request, status_code, size, referrer, user_agent
)
SELECT source_file, lines, coalesce(parsed, 0) AS raw_rows, coalesce(untimed, 0) AS rejected_rows,
    coalesce(fresh, 0) AS new_rows, raw_rows - rejected_rows - new_rows AS duplicate_rows
FROM line_counts
LEFT JOIN raw_counts USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS fresh FROM first_sightings GROUP BY ALL) USING (source_file)
