-- The summed days of use per application name and day.
-- uses: valid_applications
SELECT name, record_date, sum(total_active_days)::BIGINT AS total_days_used
FROM valid_applications
GROUP BY ALL
