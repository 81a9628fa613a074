SELECT CASE grouping(month_label, day_label, day_hour)
        WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
    coalesce(day_hour, day_label, month_label, 'all') AS period_label,
    count(DISTINCT client_ip) AS no_of_clients, coalesce(sum(no_get), 0)::BIGINT AS no_get,
    coalesce(sum(no_post), 0)::BIGINT AS no_post, coalesce(sum(no_head), 0)::BIGINT AS no_head
FROM (
    SELECT *, strftime(ts, '%m/%Y') AS month_label, strftime(ts, '%m/%d/%Y') AS day_label
    FROM stored_counts WHERE ts IS NOT NULL)
GROUP BY ROLLUP (month_label, day_label, day_hour)
