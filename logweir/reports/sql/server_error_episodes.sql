WITH slotted AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS slot, client_ip, status_code BETWEEN 500 AND 599 AS failed
    FROM timed_requests
),
bad_slots AS (
    SELECT slot, slot - to_minutes(5 * row_number() OVER (ORDER BY slot)) AS episode
    FROM slotted
    GROUP BY slot
    HAVING 10 * count(*) FILTER (failed) >= count(*)
)
SELECT min(slot) AS episode_start, max(slot) + INTERVAL 5 MINUTE AS episode_end, count(*) AS requests,
    count(*) FILTER (failed) AS errors, count(DISTINCT client_ip) FILTER (failed) AS clients_hit
FROM slotted JOIN bad_slots USING (slot)
GROUP BY episode
