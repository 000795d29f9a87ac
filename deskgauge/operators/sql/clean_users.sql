-- The fields of the valid user records.
-- uses: valid_users
SELECT * EXCLUDE (msg_offset, arrived_at, year, month) FROM valid_users
