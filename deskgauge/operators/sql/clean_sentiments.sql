-- The fields of the valid sentiment records.
-- uses: valid_sentiments
SELECT * EXCLUDE (msg_offset, arrived_at, year, month) FROM valid_sentiments
