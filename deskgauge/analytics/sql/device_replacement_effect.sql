-- Consecutive main devices of a user that do not overlap, each used on at least five days.
-- uses: valid_devices, valid_sentiments
WITH tenures AS (
    SELECT user_id, device_id, min(record_date) AS first_day, max(record_date) AS last_day,
           avg(cpu_usage) AS cpu, avg(score) AS score,
           row_number() OVER (PARTITION BY user_id ORDER BY min(record_date)) AS number
    FROM (SELECT DISTINCT ON (user_id, record_date) * FROM valid_devices ORDER BY msg_offset DESC)
    LEFT JOIN (
        SELECT user_id, record_date, avg(score_sentiment) AS score
        FROM valid_sentiments
        GROUP BY ALL
    ) USING (user_id, record_date)
    WHERE record_date IS NOT NULL
    GROUP BY user_id, device_id
    HAVING count(*) >= 5
)
SELECT user_id, new.first_day AS replaced_on, old.device_id AS old_device,
       new.device_id AS new_device, old.cpu AS cpu_before, new.cpu AS cpu_after,
       old.score AS score_before, new.score AS score_after
FROM tenures AS old JOIN tenures AS new USING (user_id)
WHERE new.number = old.number + 1 AND old.last_day < new.first_day
