-- Groups of users connected by chains of shared devices.
-- uses: valid_devices
WITH RECURSIVE holdings AS (
    SELECT DISTINCT user_id, device_id FROM valid_devices
), reach (user_id, other) AS (
    SELECT DISTINCT user_id, user_id FROM holdings
    UNION
    SELECT reach.user_id, theirs.user_id
    FROM reach
    JOIN holdings AS mine ON mine.user_id = reach.other
    JOIN holdings AS theirs ON theirs.device_id = mine.device_id
), members AS (
    SELECT user_id, min(other) AS group_id FROM reach GROUP BY user_id
)
SELECT *
FROM members
JOIN (
    SELECT group_id, count(DISTINCT user_id) AS group_users,
           count(DISTINCT device_id) AS group_devices,
           count(DISTINCT device_id) FILTER (NOT is_encrypted) AS unencrypted_devices
    FROM members JOIN valid_devices USING (user_id)
    GROUP BY group_id
) USING (group_id)
