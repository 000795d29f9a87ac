-- Each device's latest state and history before 2024-02-15.
-- uses: valid_devices
SELECT device_id, hostname, os, model, is_encrypted, user_id, record_date AS last_date,
       (DATE '2024-02-15' - last_boot::DATE)::INT AS days_since_boot,
       min(record_date) OVER device AS first_date,
       count(DISTINCT record_date) OVER device AS days_reported,
       count(DISTINCT user_id) OVER device AS holders
FROM valid_devices
WHERE record_date < DATE '2024-02-15'
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY record_date DESC, msg_offset DESC) = 1
