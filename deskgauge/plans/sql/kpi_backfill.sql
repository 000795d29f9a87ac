-- Streamed department scores with January 2024 replaced by the scores over all rows.
-- uses: sentiment_by_department, stream_join_agg
SELECT "group", date, complete.avg_sentiment_score,
       streamed.avg_sentiment_score AS previous_score, true AS backfilled
FROM sentiment_by_department AS complete LEFT JOIN stream_join_agg AS streamed USING ("group", date)
WHERE "group" IS NOT NULL AND date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
UNION ALL
SELECT "group", date, avg_sentiment_score, avg_sentiment_score, false
FROM stream_join_agg
WHERE "group" IS NOT NULL AND date NOT BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
