WITH file_lines AS (SELECT source_file, ts FROM parsed_lines WHERE origin = 'file'),
main_days AS (
    SELECT source_file, first(log_date ORDER BY lines DESC, log_date) AS main_date
    FROM (SELECT source_file, ts::DATE AS log_date, count(*) AS lines FROM file_lines WHERE ts IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT source_file, count(*) AS lines, count(*) FILTER (ts IS NULL) AS untimed_lines, main_date,
    count(*) FILTER (ts::DATE <> main_date) AS stray_lines,
    (24 - count(DISTINCT hour(ts)) FILTER (ts::DATE = main_date))::INT AS silent_hours
FROM file_lines LEFT JOIN main_days USING (source_file)
GROUP BY source_file, main_date
