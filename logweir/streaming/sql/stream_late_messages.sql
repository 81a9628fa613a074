SELECT msg_partition, msg_offset, instant AS event_ts,
    (delay_us - (delay_us % 1000 + 1000) % 1000) // 1000 AS delay_ms,
    CASE WHEN delay_us < 0 THEN 'early' ELSE 'late' END AS timing, line
FROM (SELECT *, epoch_us(sent_at) - epoch_us(instant) AS delay_us FROM parsed_lines WHERE origin = 'topic')
WHERE delay_us NOT BETWEEN 0 AND 3600000000
