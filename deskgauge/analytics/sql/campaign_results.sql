-- Turnout, scores and comments per campaign and question.
-- uses: final_responses
SELECT campaign_name, question, count(*) AS responses, count(DISTINCT user_id) AS respondents,
       count(score_sentiment) AS scored, count(*) FILTER (score_sentiment <= 2) AS negative,
       avg(score_sentiment) AS avg_score, median(score_sentiment::DOUBLE) AS median_score,
       count(*) FILTER (trim(comment, ' ') <> '') AS commented
FROM final_responses
GROUP BY ALL
