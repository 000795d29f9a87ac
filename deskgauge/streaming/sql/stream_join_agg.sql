-- Satisfaction per department and closed day among the rows that came in time.
-- uses: valid_users, valid_devices, valid_applications, valid_sentiments
-- uses: satisfaction_arrivals as gated, lateness, timely_sentiments as valid_sentiments
-- uses: timely_users as valid_users, timely_devices as valid_devices, response_combinations
SELECT department AS "group", date, count(*) AS combinations,
       avg(score_sentiment) AS avg_sentiment_score
FROM response_combinations
WHERE date IN (SELECT record_date FROM lateness WHERE closed)
GROUP BY ALL
