-- The last reading received for each device and day.
-- uses: valid_devices
SELECT device_id, record_date, user_id, model, cpu_usage, ram_usage, disk_usage,
       arrived_at AT TIME ZONE 'UTC' AS written_at
FROM valid_devices
WHERE record_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id, record_date ORDER BY arrived_at DESC, msg_offset DESC
) = 1
