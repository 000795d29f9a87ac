-- The mean score per job title and day.
-- uses: response_combinations
SELECT job_title AS "group", date, avg(score_sentiment) AS avg_sentiment_score
FROM response_combinations
GROUP BY ALL
