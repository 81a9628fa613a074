-- Relations that the other statements build on. Log files and topic messages go through the same steps;
-- origin tells them apart.
WITH messages AS NOT MATERIALIZED (
    SELECT DISTINCT msg_partition, msg_offset, sent_at, payload, regexp_replace(payload, '\n\z', '') AS line
    FROM topic_messages
),
all_lines AS NOT MATERIALIZED (
    SELECT 'file' AS origin, line_id, source_file, line FROM access_lines
    UNION ALL BY NAME
    SELECT 'topic' AS origin, msg_partition, msg_offset, sent_at, line FROM messages
),
-- f[1] to f[11] are a line's fields.
split_lines AS NOT MATERIALIZED (
    SELECT *, list_transform(
        regexp_extract_all(' ' || line, ' ("(?:\\"|[^"])*"?|[^ ]*)', 1),
        lambda piece: nullif(
            CASE WHEN starts_with(piece, '"')
                THEN replace(regexp_extract(piece, '^"((?:\\"|[^"])*)', 1), '\"', '"')
                ELSE piece END,
            '')) AS f
    FROM all_lines
),
parsed_lines AS NOT MATERIALIZED (
    SELECT *,
        line IS NULL OR regexp_full_match(line, ' *') AS blank,
        nullif(regexp_replace(string_split(f[4], ' ')[1], '[\[\]]', '', 'g'), '') AS log_time,
        regexp_replace(f[5], '[\[\]]', '', 'g') AS zone_text,
        nullif(string_split(f[6], ' ')[1], '') AS method,
        nullif(string_split(f[6], ' ')[2], '') AS target,
        CASE WHEN regexp_full_match(log_time, '\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d') AND log_time[8:11] <> '0000'
            THEN try_strptime(log_time, '%d/%b/%Y:%H:%M:%S') END AS ts,
        CASE WHEN regexp_full_match(zone_text, '[+-]\d\d[0-5]\d') AND zone_text[2:] <= '1800'
            THEN (zone_text[1] || '1')::INT * (zone_text[2:3]::INT * 60 + zone_text[4:5]::INT) END AS zone_minutes,
        ts - to_minutes(zone_minutes) AS instant
    FROM split_lines
),
raw_from_lines AS NOT MATERIALIZED (
    SELECT origin, source_file, msg_partition, msg_offset, sent_at, ts, instant,
        f[1] AS client_ip,
        log_time AS datetime,
        method,
        nullif(regexp_replace(target, '[%,-]|\?=', '', 'g'), '') AS request,
        f[7] AS status_code,
        f[8] AS size,
        nullif(regexp_replace(coalesce(nullif(f[9], '-'), 'NA'), '[%,-]|\?=', '', 'g'), '') AS referrer,
        f[10] AS user_agent
    FROM parsed_lines
    WHERE NOT blank
),
stored_raw AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(datetime, '\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d') AND datetime[8:11] <> '0000'
            THEN try_strptime(datetime, '%d/%b/%Y:%H:%M:%S') END AS ts
    FROM (SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id)), '') AS '\0' FROM raw_log_details)
),
-- The distinct raw rows with a valid time, of the files, the topic and the stored raw table.
distinct_requests AS NOT MATERIALIZED (
    SELECT DISTINCT origin, ts, client_ip, datetime, method, request, status_code, size, referrer, user_agent
    FROM (FROM raw_from_lines UNION ALL BY NAME SELECT 'table' AS origin, * FROM stored_raw)
    WHERE ts IS NOT NULL
),
cleansed_requests AS NOT MATERIALIZED (
    SELECT origin, client_ip, strftime(ts, '%m/%d/%Y %H:%M:%S') AS datetime, method, request, status_code,
        CASE WHEN regexp_full_match(size, '\d{1,15}')
            THEN regexp_replace(printf('%d.%03d', size::BIGINT // 1000, size::BIGINT % 1000), '0?0$', '') || ' KB'
            END AS size,
        user_agent,
        CASE WHEN coalesce(referrer, 'NA') = 'NA' THEN 'N' ELSE 'Y' END AS referer_present
    FROM distinct_requests
),
request_counts AS NOT MATERIALIZED (
    SELECT origin, strftime(ts, '%m/%d/%Y %H') AS day_hour, client_ip,
        count(*) FILTER (method = 'GET') AS no_get,
        count(*) FILTER (method = 'POST') AS no_post,
        count(*) FILTER (method = 'HEAD') AS no_head
    FROM distinct_requests
    GROUP BY ALL
),
-- Each request on the topic once, and whether any of its messages was on time.
topic_requests AS NOT MATERIALIZED (
    SELECT instant, date_trunc('hour', instant) AS hour_start, client_ip, method,
        bool_or(epoch_us(sent_at) - epoch_us(instant) BETWEEN 0 AND 3600000000) AS on_time
    FROM raw_from_lines
    WHERE origin = 'topic' AND instant IS NOT NULL
    GROUP BY instant, client_ip, datetime, method, request, status_code, size, referrer, user_agent
),
typed_delivery AS NOT MATERIALIZED (
    SELECT * REPLACE (
        try_cast(regexp_extract(status_code, '^\s*([+-]?\d+)\s*\z', 1) AS INTEGER) AS status_code)
    FROM (SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id)), '') AS '\0' FROM cleansed_log_details)
),
details AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(datetime, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d') AND datetime[7:10] <> '0000'
            THEN try_strptime(datetime, '%m/%d/%Y %H:%M:%S') END AS ts,
        ts::DATE AS log_date,
        strftime(ts, '%m/%d/%Y %H') AS day_hour,
        string_split(request, '?')[1] AS path,
        CASE WHEN starts_with(request, '/') THEN regexp_extract(request, '^/([^/?]*)', 1) END AS section,
        CASE WHEN regexp_full_match(size, '\d{1,12}\.\d{1,3} KB')
            THEN (size[:-4]::DECIMAL(30, 3) * 1000)::BIGINT END AS bytes
    FROM (
        SELECT 'stored' AS origin, * FROM curated_log_details
        UNION ALL BY NAME
        SELECT 'delivered' AS origin, * FROM typed_delivery)
),
timed_requests AS NOT MATERIALIZED (
    FROM details WHERE origin = 'stored' AND ts IS NOT NULL
),
client_requests AS NOT MATERIALIZED (
    FROM timed_requests WHERE client_ip IS NOT NULL
),
delivered_counts AS NOT MATERIALIZED (
    SELECT day_hour, client_ip,
        count(*) FILTER (method = 'GET') AS no_get,
        count(*) FILTER (method = 'POST') AS no_post,
        count(*) FILTER (method = 'HEAD') AS no_head
    FROM details
    WHERE origin = 'delivered' AND ts IS NOT NULL
    GROUP BY ALL
),
stored_counts AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(day_hour, '\d\d/\d\d/\d{4} \d\d') AND day_hour[7:10] <> '0000'
            THEN try_strptime(day_hour, '%m/%d/%Y %H') END AS ts
    FROM device_hour_history
)
