-- The sentiment records of the CSV exports.
-- uses: exported_sentiments
SELECT * EXCLUDE (msg_offset, arrived_at, year, month) FROM exported_sentiments
