-- The last version of each response.
-- uses: valid_sentiments
SELECT DISTINCT ON (sentiment_id) * FROM valid_sentiments ORDER BY sentiment_id, msg_offset DESC
