-- The sentiment messages as text fields.
-- uses: decoded_sentiments
SELECT * EXCLUDE (arrived_at, year, month) FROM decoded_sentiments
