-- The typed device records that pass validation, with their position and arrival.
-- uses: typed_devices
SELECT *
FROM typed_devices
WHERE trim(device_id, ' ') <> '' AND trim(user_id, ' ') <> ''
