-- The typed application records that pass validation, with their position and arrival.
-- uses: typed_applications
SELECT *
FROM typed_applications
WHERE trim(id, ' ') <> '' AND trim(user_id, ' ') <> '' AND first_seen < last_seen
