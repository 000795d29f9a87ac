-- Per day, the responses that find no partner rows or several.
-- uses: valid_users, valid_devices, valid_applications, valid_sentiments
WITH matched AS (
    SELECT record_date AS date, user_id IN (SELECT id FROM valid_users) AS known,
           (SELECT count(*) FROM valid_users AS u
            WHERE u.id = s.user_id AND u.record_date = s.record_date) AS users,
           (SELECT count(*) FROM valid_devices AS d
            WHERE d.user_id = s.user_id AND d.record_date = s.record_date) AS devices,
           (SELECT count(*) FROM valid_applications AS a
            WHERE a.user_id = s.user_id AND a.record_date = s.record_date) AS applications
    FROM valid_sentiments AS s
)
SELECT date, count(*) AS responses, count(*) FILTER (NOT known) AS unknown_user,
       count(*) FILTER (users = 0) AS no_user_row, count(*) FILTER (devices = 0) AS no_device_row,
       count(*) FILTER (applications = 0) AS no_application_row,
       count(*) FILTER (users * devices > 0) AS counted,
       count(*) FILTER (users * devices > 1) AS overweighted,
       sum(users * devices)::BIGINT AS total_weight
FROM matched
GROUP BY date
