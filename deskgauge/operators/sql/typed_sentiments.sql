-- Every sentiment record, valid or not, with its fields typed. Unreadable values are null.
SELECT
    msg_offset,
    arrived_at,
    sentiment_id,
    user_id,
    campaign_name,
    question,
    response,
    try_cast(regexp_extract(score_sentiment, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INT)
        AS score_sentiment,
    date_response,
    comment,
    CASE WHEN regexp_full_match(record_date, '\d{4}-\d\d-\d\d') AND record_date > '0001'
         THEN try_cast(record_date AS DATE) END AS record_date,
    year,
    month
FROM sentiment_feed
