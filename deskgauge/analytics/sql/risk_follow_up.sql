-- Subjects at risk from 2023-12-17 to 2024-01-15, or from 2024-01-16 on, as of 2024-02-15.
-- uses: valid_devices, valid_applications, user_risk_combinations
WITH scores (kind, subject_id, date, score) AS (
    SELECT 'user', user_id, date, score_risk FROM user_risk_combinations
    UNION ALL
    SELECT 'device', device_id, record_date,
           if(NOT is_encrypted, 1, 0) + if(DATE '2024-02-15' - last_boot::DATE > 90, 1, 0)
               + if(cpu_usage > 85, 1, 0) + if(ram_usage > 85, 1, 0)
    FROM valid_devices
    UNION ALL
    SELECT 'application', id, record_date,
           if(cpu_consumption > 80, 1, 0) + if(ram_consumption > 80, 1, 0)
               + if(crash_rate > 0.3, 1, 0)
    FROM valid_applications
)
SELECT kind, subject_id,
       max(score) FILTER (date <= DATE '2024-01-15') AS earlier_score,
       max(score) FILTER (date > DATE '2024-01-15') AS recent_score,
       count(DISTINCT date) FILTER (date <= DATE '2024-01-15' AND score >= 2) AS earlier_days,
       count(DISTINCT date) FILTER (date > DATE '2024-01-15' AND score >= 2) AS recent_days,
       CASE
           WHEN earlier_score >= 2 AND recent_score >= 2 THEN 'persisting'
           WHEN recent_score >= 2 THEN 'new'
           WHEN recent_score IS NULL THEN 'unseen'
           ELSE 'cleared'
       END AS status
FROM scores
WHERE date >= DATE '2023-12-17'
GROUP BY kind, subject_id
HAVING max(score) >= 2
