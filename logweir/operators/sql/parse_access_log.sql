SELECT line_id, f[1] AS client_ip, f[2] AS ident, f[3] AS remote_user,
    regexp_replace(f[4], '[\[\]]', '', 'g') AS log_time, zone_text AS zone_offset, f[6] AS request_line,
    f[7] AS status_code, f[8] AS size, f[9] AS referrer, f[10] AS user_agent, f[11] AS forwarded_for,
    CASE WHEN NOT contains(f[4], ' ') THEN instant END AS event_ts
FROM parsed_lines
WHERE origin = 'file'
