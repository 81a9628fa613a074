SELECT line, count(*) FILTER (origin = 'file') AS file_copies, count(*) FILTER (origin = 'topic') AS topic_copies
FROM all_lines
WHERE line IS NOT NULL
GROUP BY line
