-- The typed user records that pass validation, with their position and arrival.
-- uses: typed_users
SELECT *
FROM typed_users
WHERE trim(id, ' ') <> '' AND trim(user_uid, ' ') <> '' AND first_seen < last_seen
