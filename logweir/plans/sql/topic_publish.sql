SELECT line_id, encode(line || chr(10)) AS payload, octet_length(payload)::INTEGER AS payload_bytes
FROM access_lines
WHERE line IS NOT NULL
