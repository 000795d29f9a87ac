-- Every device reading and application record on the day of a known user's negative response.
-- uses: valid_users, valid_devices, valid_applications, valid_sentiments
SELECT user_id, record_date AS date, model, os, total_active_days, cpu_usage, ram_usage
FROM valid_sentiments
JOIN valid_devices USING (user_id, record_date)
JOIN valid_applications USING (user_id, record_date)
WHERE score_sentiment <= 2 AND user_id IN (SELECT id FROM valid_users)
