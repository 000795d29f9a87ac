-- The text fields of every sentiment record in the CSV exports.
-- uses: csv_records
SELECT
    file_id,
    NULL::BIGINT AS msg_offset,
    arrived_at,
    nullif(cells[list_position(header, 'sentiment_id')], '') AS sentiment_id,
    nullif(cells[list_position(header, 'user_id')], '') AS user_id,
    nullif(cells[list_position(header, 'campaign_name')], '') AS campaign_name,
    nullif(cells[list_position(header, 'question')], '') AS question,
    nullif(cells[list_position(header, 'response')], '') AS response,
    nullif(cells[list_position(header, 'score_sentiment')], '') AS score_sentiment,
    nullif(cells[list_position(header, 'date_response')], '') AS date_response,
    nullif(cells[list_position(header, 'comment')], '') AS comment,
    nullif(cells[list_position(header, 'record_date')], '') AS record_date,
    nullif(cells[list_position(header, 'year')], '') AS year,
    nullif(cells[list_position(header, 'month')], '') AS month
FROM csv_records
WHERE feed = 'sentiments'
