-- The last record of each user and day, if it is still alive at the start of 2024-02-15.
-- uses: valid_users
SELECT id, record_date, department, job_title, arrived_at AT TIME ZONE 'UTC' AS written_at,
       written_at + INTERVAL 864000 SECOND AS expires_at
FROM valid_users
WHERE record_date IS NOT NULL
QUALIFY expires_at > TIMESTAMP '2024-02-15' AND row_number() OVER (
    PARTITION BY id, record_date ORDER BY arrived_at DESC, msg_offset DESC
) = 1
