-- The summed crash rate per application id and day.
-- uses: valid_applications
SELECT id, record_date AS date, sum(crash_rate) AS sum_crash_rate
FROM valid_applications
GROUP BY ALL
