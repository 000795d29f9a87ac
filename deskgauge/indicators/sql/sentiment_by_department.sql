-- The mean score per department and day.
-- uses: response_combinations
SELECT department AS "group", date, avg(score_sentiment) AS avg_sentiment_score
FROM response_combinations
GROUP BY ALL
