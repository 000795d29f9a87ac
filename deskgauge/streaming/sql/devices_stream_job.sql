-- What the device stream job stores: the batch result over all its messages.
-- uses: decoded_devices as device_feed, device_measures
SELECT * FROM device_measures
