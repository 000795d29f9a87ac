-- Every combination of a response, a user record and a device reading of one user and day.
-- uses: valid_sentiments, valid_users, valid_devices
SELECT s.record_date AS date, score_sentiment, department, job_title, model
FROM valid_sentiments AS s
JOIN valid_users AS u ON u.id = s.user_id AND u.record_date = s.record_date
JOIN valid_devices AS d ON d.user_id = s.user_id AND d.record_date = s.record_date
