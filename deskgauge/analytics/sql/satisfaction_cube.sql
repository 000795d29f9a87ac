-- Satisfaction for every subset of department, job title and month.
-- uses: final_responses, daily_positions
SELECT grouping(department, job_title, month_start)::INT AS rolled_up,
       department, job_title, month_start, count(*) AS responses,
       avg(score_sentiment) AS avg_score, avg((score_sentiment <= 2)::INT) AS negative_share
FROM (
    SELECT *, date_trunc('month', record_date)::DATE AS month_start
    FROM final_responses
    WHERE score_sentiment IS NOT NULL AND record_date IS NOT NULL
) AS r
ASOF LEFT JOIN daily_positions AS p ON p.user_id = r.user_id AND r.record_date >= p.record_date
GROUP BY CUBE (department, job_title, month_start)
HAVING count(*) > 0
