SELECT 'raw_log_details' AS table_name, count(*) AS row_count FROM raw_from_lines WHERE origin = 'file'
UNION ALL SELECT 'cleansed_log_details', count(*) FROM distinct_requests WHERE origin = 'file'
UNION ALL SELECT 'curated_log_details', count(*) FROM distinct_requests WHERE origin = 'file'
UNION ALL SELECT 'log_agg_per_device', count(*) FROM request_counts WHERE origin = 'file'
UNION ALL SELECT 'log_agg_across_device', count(DISTINCT day_hour) FROM request_counts WHERE origin = 'file'
