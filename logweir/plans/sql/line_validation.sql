SELECT line_id, source_file, line,
    CASE
        WHEN blank THEN 'blank'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN coalesce(f[1], '-') = '-' THEN 'no_client'
        WHEN method IS NULL OR target IS NULL THEN 'bad_request'
        WHEN NOT regexp_full_match(coalesce(f[7], ''), '[1-5]\d\d') THEN 'bad_status'
        WHEN NOT regexp_full_match(coalesce(f[8], ''), '-|\d{1,15}') THEN 'bad_size'
        WHEN f[11] IS NULL THEN 'incomplete'
    END AS reason,
    reason IN ('blank', 'bad_time') AS rejected
FROM parsed_lines
WHERE origin = 'file' AND reason IS NOT NULL
