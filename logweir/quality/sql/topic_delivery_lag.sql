SELECT sent_date, count(*) AS messages,
    count(*) FILTER (delay_ms < 0) AS early,
    count(*) FILTER (delay_ms > 60000) AS over_a_minute,
    count(*) FILTER (delay_ms > 600000) AS over_ten_minutes,
    count(*) FILTER (delay_ms > 3600000) AS over_an_hour,
    count(*) FILTER (delay_ms > 86400000) AS over_a_day,
    max(delay_ms) AS longest_delay_ms
FROM (
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
        floor((epoch_us(sent_at) - epoch_us(instant)) * 0.001)::BIGINT AS delay_ms
    FROM parsed_lines
    WHERE origin = 'topic' AND instant IS NOT NULL)
GROUP BY ALL
