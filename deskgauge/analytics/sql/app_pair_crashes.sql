-- Pairs of applications that share at least five user days, and their joint instability.
-- uses: valid_applications
WITH present AS (
    SELECT user_id, record_date, id, bool_or(crash_rate > 0.3) AS unstable
    FROM valid_applications
    GROUP BY ALL
)
SELECT a.id AS app_a, b.id AS app_b, count(*) AS shared_days,
       count(*) FILTER (a.unstable) AS a_unstable, count(*) FILTER (b.unstable) AS b_unstable,
       count(*) FILTER (a.unstable AND b.unstable) AS both_unstable,
       both_unstable * shared_days / nullif(a_unstable * b_unstable, 0) AS lift
FROM present AS a JOIN present AS b USING (user_id, record_date)
WHERE a.id < b.id
GROUP BY a.id, b.id
HAVING shared_days >= 5
