WITH visits AS (
    SELECT DISTINCT client_ip, ts::DATE AS log_date, min(ts::DATE) OVER (PARTITION BY client_ip) AS first_date
    FROM stored_counts
    WHERE ts IS NOT NULL AND client_ip IS NOT NULL
)
SELECT first_date, (log_date - first_date)::INTEGER AS days_later, count(*) AS clients, cohort_size,
    clients / cohort_size AS retention
FROM visits
JOIN (SELECT first_date, count(DISTINCT client_ip) AS cohort_size FROM visits GROUP BY ALL) USING (first_date)
GROUP BY first_date, days_later, cohort_size
