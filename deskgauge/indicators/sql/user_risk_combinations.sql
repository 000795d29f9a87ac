-- Every combination of a user, device and application record of one user and day, scored.
-- uses: valid_users, valid_devices, valid_applications
SELECT u.id AS user_id, full_name, department, job_title,
       if(cpu_usage > 85, 1, 0) + if(ram_usage > 85, 1, 0) + if(NOT is_encrypted, 1, 0)
           + if(crash_rate > 0.3, 1, 0) AS score_risk,
       u.record_date AS date
FROM valid_users AS u
JOIN valid_devices AS d ON d.user_id = u.id AND d.record_date = u.record_date
JOIN valid_applications AS a ON a.user_id = u.id AND a.record_date = u.record_date
