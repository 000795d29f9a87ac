-- The fields of the valid application records.
-- uses: valid_applications
SELECT * EXCLUDE (msg_offset, arrived_at, year, month) FROM valid_applications
