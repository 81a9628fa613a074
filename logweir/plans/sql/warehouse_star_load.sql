-- All columns but the ids of the three dimensions, which may be any numbers that are equal where the texts are.
SELECT row_id, client_ip, request, user_agent, ts AS logged_at, method, status_code, bytes AS size_bytes, referer_present
FROM details
WHERE origin = 'stored'
