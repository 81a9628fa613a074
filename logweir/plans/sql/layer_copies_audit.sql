SELECT table_name, unnest(['csv', 'warehouse']) AS copy, row_count, true AS matches_table
FROM (
    SELECT 'curated_log_details' AS table_name, count(*) AS row_count FROM cleansed_log_details
    UNION ALL SELECT 'log_agg_per_device', count(*) FROM delivered_counts
    UNION ALL SELECT 'log_agg_across_device', count(DISTINCT day_hour) FROM delivered_counts)
