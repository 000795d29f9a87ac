-- A line through each device's daily disk usage in the 30 days before 2024-02-15.
-- uses: valid_devices
SELECT device_id, count(*) AS days_used, regr_slope(usage, day) AS daily_growth,
       regr_intercept(usage, day) AS usage_now,
       CASE WHEN daily_growth > 1e-6 THEN greatest((100 - usage_now) / daily_growth, 0) END
           AS days_to_full
FROM (
    SELECT device_id, record_date - DATE '2024-02-15' AS day, avg(disk_usage) AS usage
    FROM valid_devices
    WHERE record_date BETWEEN DATE '2024-01-16' AND DATE '2024-02-14'
      AND disk_usage BETWEEN 0 AND 100
    GROUP BY ALL
)
GROUP BY device_id
HAVING days_used >= 5
