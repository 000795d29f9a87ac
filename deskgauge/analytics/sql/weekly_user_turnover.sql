-- Active, new, retained, returning and lapsed users per week.
-- uses: valid_users
WITH active AS (
    SELECT DISTINCT id, date_trunc('week', record_date)::DATE AS week_start
    FROM valid_users
    WHERE number_of_days_since_last_seen < 6 AND record_date IS NOT NULL
), weeks AS (
    SELECT week_start, count(*) AS active_users,
           count(*) FILTER (previous IS NULL) AS first_time,
           count(*) FILTER (previous = week_start - 7) AS retained,
           count(*) FILTER (previous < week_start - 7) AS returned
    FROM (
        SELECT *, lag(week_start) OVER (PARTITION BY id ORDER BY week_start) AS previous FROM active
    )
    GROUP BY week_start
)
SELECT *, (SELECT count(*) FROM active WHERE week_start = weeks.week_start - 7) - retained AS lapsed
FROM weeks
