-- Records of active users and their mean active days per department and day.
-- uses: valid_users
SELECT department, record_date AS date, count(*) AS total_active_users,
       avg(total_active_days) AS avg_active_days
FROM valid_users
WHERE number_of_days_since_last_seen < 6
GROUP BY ALL
