-- The fields of the valid device records.
-- uses: valid_devices
SELECT * EXCLUDE (msg_offset, arrived_at, year, month) FROM valid_devices
