-- One wide row per user and day found in any feed.
-- uses: daily_positions, valid_devices, valid_applications, valid_sentiments
SELECT user_id, record_date AS date, department, coalesce(devices, 0) AS devices,
       coalesce(applications, 0) AS applications, coalesce(responses, 0) AS responses,
       max_cpu_usage, max_ram_usage, max_crash_rate, min_score,
       coalesce(unencrypted, false) AS any_unencrypted
FROM daily_positions
FULL JOIN (
    SELECT user_id, record_date, count(DISTINCT device_id) AS devices,
           max(cpu_usage) AS max_cpu_usage, max(ram_usage) AS max_ram_usage,
           bool_or(NOT is_encrypted) AS unencrypted
    FROM valid_devices
    GROUP BY ALL
) USING (user_id, record_date)
FULL JOIN (
    SELECT user_id, record_date, count(DISTINCT id) AS applications,
           max(crash_rate) AS max_crash_rate
    FROM valid_applications
    GROUP BY ALL
) USING (user_id, record_date)
FULL JOIN (
    SELECT user_id, record_date, count(DISTINCT sentiment_id) AS responses,
           min(score_sentiment) AS min_score
    FROM valid_sentiments
    GROUP BY ALL
) USING (user_id, record_date)
WHERE record_date IS NOT NULL
