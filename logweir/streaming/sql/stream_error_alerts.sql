WITH placed AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(sent_at))) - to_minutes(unnest([0, 5, 10]))
        AS window_start, f[7] AS status
    FROM parsed_lines
    WHERE origin = 'topic' AND regexp_full_match(f[7], '\d{3}')
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS requests,
    count(*) FILTER (starts_with(status, '5')) AS errors, errors / requests AS error_rate
FROM placed
GROUP BY window_start
HAVING errors >= 3 AND errors * 10 >= requests
