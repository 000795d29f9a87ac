-- The mean score per day.
-- uses: response_combinations
SELECT date, avg(score_sentiment) AS avg_sentiment_score
FROM response_combinations
GROUP BY ALL
