-- Each negative response with its user's crashes that arrived in the 24 hours up to it.
-- uses: valid_sentiments, valid_applications
SELECT DISTINCT s.msg_offset AS response_offset, a.msg_offset AS app_offset, s.user_id,
       score_sentiment, a.id AS app_id, crash_rate
FROM valid_sentiments AS s
LEFT JOIN valid_applications AS a
    ON a.user_id = s.user_id AND a.crash_rate > 0.3
    AND a.arrived_at BETWEEN s.arrived_at - INTERVAL 24 HOUR AND s.arrived_at
WHERE score_sentiment <= 2
