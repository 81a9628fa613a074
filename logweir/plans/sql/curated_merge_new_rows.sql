-- All columns but row_id; inserted rows may get any unused numbers.
SELECT 'stored' AS origin, row_id AS origin_row_id, * EXCLUDE (row_id) FROM curated_log_details
UNION ALL
SELECT 'delivered', row_id, * EXCLUDE (row_id)
FROM typed_delivery d
WHERE NOT EXISTS (
    FROM curated_log_details s
    WHERE s.client_ip IS NOT DISTINCT FROM d.client_ip AND s.datetime IS NOT DISTINCT FROM d.datetime
        AND s.method IS NOT DISTINCT FROM d.method AND s.request IS NOT DISTINCT FROM d.request
        AND s.status_code IS NOT DISTINCT FROM d.status_code AND s.size IS NOT DISTINCT FROM d.size
        AND s.user_agent IS NOT DISTINCT FROM d.user_agent
        AND s.referer_present IS NOT DISTINCT FROM d.referer_present)
