-- All columns but row_id, which may be any numbers that are distinct within a layer.
SELECT 'raw' AS layer, client_ip, datetime, method, request, status_code, size, referrer, user_agent,
    NULL::VARCHAR AS referer_present
FROM raw_from_lines
UNION ALL
SELECT 'cleansed', client_ip, strftime(ts, '%m/%d/%Y %H:%M:%S'), method, request, status_code,
    CASE WHEN regexp_full_match(size, '\d{1,15}')
        THEN regexp_replace(printf('%d.%03d', size::BIGINT // 1000, size::BIGINT % 1000), '0?0$', '') || ' KB' END,
    NULL, user_agent, CASE WHEN coalesce(referrer, 'NA') = 'NA' THEN 'N' ELSE 'Y' END
FROM (
    SELECT DISTINCT ts, client_ip, datetime, method, request, status_code, size, referrer, user_agent
    FROM raw_from_lines
    WHERE ts IS NOT NULL)
