SELECT table_name, ts::DATE AS log_date,
    count(*) FILTER (ts IS NULL OR ts >= '2024-01-01') AS kept_rows,
    count(*) FILTER (ts < '2024-01-01') AS archived_rows,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (
    SELECT 'raw_log_details' AS table_name, row_id, ts FROM stored_raw
    UNION ALL
    SELECT if(origin = 'stored', 'curated_log_details', 'cleansed_log_details'), row_id, ts FROM details)
GROUP BY ALL
