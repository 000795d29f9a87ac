-- The valid user records that are dated and not late.
-- uses: valid_users, lateness
SELECT *
FROM valid_users
WHERE msg_offset IN (SELECT msg_offset FROM lateness WHERE feed = 'users' AND NOT late)
