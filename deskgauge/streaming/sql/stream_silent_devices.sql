-- Gaps of more than 168 hours after a device's message, up to its next or the end of the stream.
-- uses: valid_devices
WITH heard AS (
    SELECT DISTINCT device_id, arrived_at AT TIME ZONE 'UTC' AS last_heard FROM valid_devices
)
SELECT *, lead(last_heard) OVER (PARTITION BY device_id ORDER BY last_heard) AS resumed_at
FROM heard
QUALIFY coalesce(resumed_at, max(last_heard) OVER ()) > last_heard + INTERVAL 168 HOUR
