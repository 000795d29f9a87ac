-- Encryption by each device's last reading of the week, per department.
-- uses: valid_devices, daily_positions
SELECT week_start, department, count(*) AS devices, count(*) FILTER (is_encrypted) AS encrypted,
       count(*) FILTER (NOT is_encrypted) AS unencrypted,
       count(*) FILTER (is_encrypted IS NULL) AS undetermined,
       encrypted / devices AS encrypted_share
FROM (
    SELECT *, date_trunc('week', record_date)::DATE AS week_start
    FROM valid_devices
    WHERE record_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device_id, week_start ORDER BY record_date DESC, msg_offset DESC
    ) = 1
) AS d
ASOF LEFT JOIN daily_positions AS p ON p.user_id = d.user_id AND d.record_date >= p.record_date
GROUP BY week_start, department
