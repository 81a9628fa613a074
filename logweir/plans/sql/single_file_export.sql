SELECT row_id, row_number() OVER (ORDER BY ts NULLS LAST, c.client_ip NULLS LAST, row_id) AS record_no,
    nullif(day_hour, '') AS day_hour, nullif(client_ip, '') AS client_ip, no_get, no_post, no_head
FROM stored_counts c
