-- Installations not opened in the 30 days before 2024-02-15, per application.
-- uses: valid_applications
SELECT id, name, count(*) AS installations,
       count(*) FILTER (last_use < TIMESTAMP '2024-01-16') AS dormant,
       dormant / installations AS dormant_share, max(last_use) AS last_used
FROM (SELECT id, user_id, max(last_seen) AS last_use FROM valid_applications GROUP BY ALL)
JOIN (
    SELECT id, arg_max_null(name, msg_offset) AS name FROM valid_applications GROUP BY id
) USING (id)
GROUP BY id, name
