-- The distinct device readings.
-- uses: clean_devices
SELECT DISTINCT * FROM clean_devices
