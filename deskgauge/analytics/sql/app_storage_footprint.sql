-- The latest size of every installation before 2024-02-15, per maker and storage policy.
-- uses: valid_applications
SELECT compagny, storage_policy, count(DISTINCT id) AS applications, count(*) AS installations,
       sum(database_usage) AS total_mb, max(database_usage) AS largest_mb
FROM (
    SELECT DISTINCT ON (id, user_id) *
    FROM valid_applications
    WHERE record_date < DATE '2024-02-15' AND database_usage >= 0
    ORDER BY record_date DESC, msg_offset DESC
)
GROUP BY ALL
