-- Users last seen at least 21 days before 2024-02-15, with what they still hold.
-- uses: valid_users, valid_applications, device_inventory
SELECT *, (SELECT count(*) FROM device_inventory AS d WHERE d.user_id = u.user_id) AS devices,
       (SELECT count(*) FROM device_inventory AS d
        WHERE d.user_id = u.user_id AND NOT is_encrypted) AS unencrypted,
       (SELECT count(DISTINCT id) FROM valid_applications AS a
        WHERE a.user_id = u.user_id AND record_date < DATE '2024-02-15') AS applications
FROM (
    SELECT id AS user_id, last(department ORDER BY record_date, msg_offset) AS department,
           (DATE '2024-02-15' - max(last_seen)::DATE)::INT AS days_absent
    FROM valid_users
    WHERE record_date < DATE '2024-02-15'
    GROUP BY id
) AS u
WHERE days_absent >= 21
