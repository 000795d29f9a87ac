-- The typed sentiment records that pass validation, with their position and arrival.
-- uses: typed_sentiments
SELECT *
FROM typed_sentiments
WHERE trim(sentiment_id, ' ') <> '' AND trim(user_id, ' ') <> ''
