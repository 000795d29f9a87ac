-- The mean score per device model and day.
-- uses: response_combinations
SELECT model AS "group", date, avg(score_sentiment) AS avg_sentiment_score
FROM response_combinations
GROUP BY ALL
