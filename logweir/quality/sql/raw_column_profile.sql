WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM raw_log_details UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (client_ip, datetime, method, request, status_code, size, referrer, user_agent))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (value IN ('-', 'NA', '')), 0)::BIGINT AS placeholder_rows,
    count(value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM unnest(['client_ip', 'datetime', 'method', 'request', 'status_code', 'size', 'referrer', 'user_agent'])
    AS every_column (column_name)
LEFT JOIN counted USING (column_name)
GROUP BY column_name
