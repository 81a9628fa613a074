SELECT row_id, row_number() OVER (ORDER BY ts NULLS LAST, client_ip NULLS LAST, row_id) - 1 AS dense_id,
    datetime, client_ip
FROM details
WHERE origin = 'stored'
