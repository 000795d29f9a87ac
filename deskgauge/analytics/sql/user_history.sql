-- Versions of each user's department and job title.
-- uses: daily_positions
WITH marked AS (
    SELECT *, row_number() OVER days = 1
              OR department IS DISTINCT FROM lag(department) OVER days
              OR job_title IS DISTINCT FROM lag(job_title) OVER days AS starts
    FROM daily_positions
    WINDOW days AS (PARTITION BY user_id ORDER BY record_date)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY record_date) AS version
    FROM marked
)
SELECT user_id, min(record_date) AS valid_from,
       lead(min(record_date)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
       department, job_title, count(*) AS snapshots
FROM numbered
GROUP BY user_id, version, department, job_title
