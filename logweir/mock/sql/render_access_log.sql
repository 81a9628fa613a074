SELECT line_id, string_agg(
    CASE
        WHEN place IN (9, 11) THEN '"' || replace(trim(field, ' '), '"', '\"') || '"'
        WHEN regexp_matches(field, '[ "]') THEN '"' || replace(field, '"', '\"') || '"'
        ELSE field
    END, ' ' ORDER BY place) AS rendered
FROM (
    SELECT line_id, place, coalesce(f[place], '') AS field
    FROM (SELECT line_id, f, unnest(range(1, 12)) AS place FROM parsed_lines WHERE origin = 'file' AND NOT blank))
GROUP BY line_id
