-- Each department's mean score over seven days and over the seven before.
-- uses: response_combinations
WITH scored AS (SELECT * FROM response_combinations WHERE score_sentiment IS NOT NULL)
SELECT day.department, day.date, count(*) FILTER (day.date - scored.date < 7) AS combinations_7d,
       avg(score_sentiment) FILTER (day.date - scored.date < 7) AS avg_score_7d,
       avg(score_sentiment) FILTER (day.date - scored.date >= 7) AS avg_score_previous
FROM (SELECT DISTINCT department, date FROM scored) AS day
JOIN scored ON scored.department IS NOT DISTINCT FROM day.department
    AND scored.date BETWEEN day.date - 13 AND day.date
GROUP BY day.department, day.date
