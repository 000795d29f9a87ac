-- The text fields of every sentiment message; all null unless it is a JSON object.
SELECT
    msg_offset,
    arrived_at,
    body IS NULL AS malformed,
    body ->> 'sentiment_id' AS sentiment_id,
    body ->> 'user_id' AS user_id,
    body ->> 'campaign_name' AS campaign_name,
    body ->> 'question' AS question,
    body ->> 'response' AS response,
    body ->> 'score_sentiment' AS score_sentiment,
    body ->> 'date_response' AS date_response,
    body ->> 'comment' AS comment,
    body ->> 'record_date' AS record_date,
    body ->> 'year' AS year,
    body ->> 'month' AS month
FROM (
    SELECT *, try(CASE WHEN json_type(decode(payload)) = 'OBJECT' THEN decode(payload) END) AS body
    FROM sentiment_topic
)
