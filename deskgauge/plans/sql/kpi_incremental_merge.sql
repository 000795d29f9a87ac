-- Daily application statistics over all rows, and what the arrivals of February did to them.
-- uses: valid_applications
SELECT name, record_date, count(*) AS row_count,
       sum(total_active_days)::BIGINT AS total_days_used, avg(crash_rate) AS avg_crash_rate,
       CASE WHEN max(arrived_at) < TIMESTAMPTZ '2024-02-01 00:00:00+00' THEN 'kept'
            WHEN min(arrived_at) >= TIMESTAMPTZ '2024-02-01 00:00:00+00' THEN 'inserted'
            ELSE 'updated' END AS status
FROM valid_applications
WHERE name IS NOT NULL AND record_date IS NOT NULL
GROUP BY name, record_date
