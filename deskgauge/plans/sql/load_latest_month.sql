-- Valid rows per feed and period up to February 2024, marking the newest period.
-- uses: valid_users, valid_devices, valid_applications, valid_sentiments
WITH periods AS (
    SELECT feed,
           try_cast(regexp_extract(year, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INT) AS year,
           try_cast(regexp_extract(month, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INT) AS month
    FROM (
        SELECT 'users' AS feed, year, month FROM valid_users
        UNION ALL SELECT 'devices', year, month FROM valid_devices
        UNION ALL SELECT 'applications', year, month FROM valid_applications
        UNION ALL SELECT 'sentiments', year, month FROM valid_sentiments
    )
)
SELECT feed, year, month, count(*) AS row_count,
       row_number() OVER (PARTITION BY feed ORDER BY year DESC, month DESC) = 1 AS latest
FROM periods
WHERE month BETWEEN 1 AND 12 AND (year < 2024 OR year = 2024 AND month <= 2)
GROUP BY feed, year, month
