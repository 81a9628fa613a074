WITH marked AS (
    SELECT msg_partition, msg_offset,
        msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS gap,
        payload IS NOT NULL AND msg_offset > min(msg_offset) OVER (PARTITION BY msg_partition, payload) AS is_resent
    FROM messages
)
SELECT msg_partition, deliveries, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (gap > 0) AS gaps, coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (is_resent) AS resent
FROM marked
JOIN (SELECT msg_partition, count(*) AS deliveries FROM topic_messages GROUP BY ALL) USING (msg_partition)
GROUP BY msg_partition, deliveries
