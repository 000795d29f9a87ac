-- The valid application records that are dated and not late.
-- uses: valid_applications, lateness
SELECT *
FROM valid_applications
WHERE msg_offset IN (SELECT msg_offset FROM lateness WHERE feed = 'applications' AND NOT late)
