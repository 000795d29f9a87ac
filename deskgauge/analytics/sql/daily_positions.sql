-- Each user's last record of each day.
-- uses: valid_users
SELECT id AS user_id, record_date, department, job_title
FROM valid_users
WHERE record_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, record_date ORDER BY msg_offset DESC) = 1
