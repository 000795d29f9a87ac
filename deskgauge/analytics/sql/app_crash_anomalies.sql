-- Days more than three standard deviations above the 14 days before.
-- uses: valid_applications
WITH daily AS (
    SELECT id, record_date AS date, avg(crash_rate) AS rate
    FROM valid_applications
    WHERE record_date IS NOT NULL AND crash_rate IS NOT NULL
    GROUP BY ALL
)
SELECT *, (avg_crash_rate - baseline_mean) / baseline_sd AS z_score
FROM (
    SELECT day.id, day.date, day.rate AS avg_crash_rate, count(*) AS baseline_days,
           avg(past.rate) AS baseline_mean, stddev_samp(past.rate) AS baseline_sd
    FROM daily AS day
    JOIN daily AS past ON past.id = day.id AND past.date BETWEEN day.date - 14 AND day.date - 1
    GROUP BY ALL
)
WHERE baseline_days >= 5 AND baseline_sd > 1e-9 AND round(z_score, 6) > 3
