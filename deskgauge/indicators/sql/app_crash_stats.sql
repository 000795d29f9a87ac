-- The mean crash rate per application name and day.
-- uses: valid_applications
SELECT name, record_date, avg(crash_rate) AS avg_crash_rate
FROM valid_applications
GROUP BY ALL
