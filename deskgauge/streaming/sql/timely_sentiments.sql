-- The valid sentiment records that are dated and not late.
-- uses: valid_sentiments, lateness
SELECT *
FROM valid_sentiments
WHERE msg_offset IN (SELECT msg_offset FROM lateness WHERE feed = 'sentiments' AND NOT late)
