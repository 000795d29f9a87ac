-- The valid device records that are dated and not late.
-- uses: valid_devices, lateness
SELECT *
FROM valid_devices
WHERE msg_offset IN (SELECT msg_offset FROM lateness WHERE feed = 'devices' AND NOT late)
