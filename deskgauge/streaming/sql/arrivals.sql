-- Every dated, valid record with the UTC day on which it was delivered.
-- uses: valid_users, valid_devices, valid_applications, valid_sentiments
SELECT feed, msg_offset, (arrived_at AT TIME ZONE 'UTC')::DATE AS delivery, record_date
FROM (
    SELECT 'users' AS feed, msg_offset, arrived_at, record_date FROM valid_users
    UNION ALL SELECT 'devices', msg_offset, arrived_at, record_date FROM valid_devices
    UNION ALL SELECT 'applications', msg_offset, arrived_at, record_date FROM valid_applications
    UNION ALL SELECT 'sentiments', msg_offset, arrived_at, record_date FROM valid_sentiments
)
WHERE record_date IS NOT NULL
