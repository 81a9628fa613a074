SELECT msg_partition, msg_offset, date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS sent_hour, line
FROM messages
WHERE payload IS NOT NULL
