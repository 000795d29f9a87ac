-- Sets of two or more applications that at least 2% of the users, and at least three, have.
-- uses: valid_applications
WITH RECURSIVE owners AS (
    SELECT id, list(DISTINCT user_id) AS users,
           (SELECT count(DISTINCT user_id) FROM valid_applications) AS everyone
    FROM valid_applications
    GROUP BY id
), bundles (app_ids, users, everyone) AS (
    SELECT [id], users, everyone FROM owners
    UNION ALL
    SELECT list_append(b.app_ids, o.id), list_intersect(b.users, o.users) AS common, o.everyone
    FROM bundles AS b JOIN owners AS o ON o.id > b.app_ids[-1]
    WHERE len(common) >= 3 AND len(common) * 50 >= o.everyone
)
SELECT app_ids, len(app_ids)::INT AS app_count, len(users) AS user_count,
       len(users) / everyone AS user_share
FROM bundles
WHERE len(app_ids) >= 2
