-- Feedback in the week after a user's day, by that day's highest risk score.
-- uses: user_risk_combinations, valid_sentiments
SELECT score_risk, count(*) AS user_days, count(lowest) AS answered_days,
       count(*) FILTER (lowest <= 2) AS negative_days,
       negative_days / nullif(answered_days, 0) AS negative_rate
FROM (
    SELECT score_risk, (
        SELECT min(score_sentiment) FROM valid_sentiments AS s
        WHERE s.user_id = day.user_id AND s.record_date BETWEEN day.date + 1 AND day.date + 7
    ) AS lowest
    FROM (
        SELECT user_id, date, max(score_risk) AS score_risk FROM user_risk_combinations GROUP BY ALL
    ) AS day
)
GROUP BY score_risk
