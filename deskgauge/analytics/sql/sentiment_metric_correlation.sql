-- Pearson's coefficient between the mean score and each mean metric of a user's day.
-- uses: valid_sentiments, valid_devices, valid_applications
WITH readings AS (
    SELECT user_id, record_date, unnest(['cpu_usage', 'ram_usage', 'disk_usage']) AS metric,
           unnest([cpu_usage, ram_usage, disk_usage]) AS amount
    FROM valid_devices
    UNION ALL
    SELECT user_id, record_date, unnest(['crash_rate', 'cpu_consumption', 'ram_consumption']),
           unnest([crash_rate, cpu_consumption, ram_consumption])
    FROM valid_applications
), pairs AS (
    SELECT metric, amount, score
    FROM (SELECT user_id, record_date, metric, avg(amount) AS amount FROM readings GROUP BY ALL)
    JOIN (
        SELECT user_id, record_date, avg(score_sentiment) AS score
        FROM valid_sentiments
        GROUP BY ALL
    ) USING (user_id, record_date)
    WHERE amount IS NOT NULL AND score IS NOT NULL
)
SELECT metric, count(score) AS user_days,
       CASE WHEN min(score) < max(score) AND min(amount) < max(amount)
            THEN corr(score, amount) END AS correlation
FROM unnest([
    'cpu_usage', 'ram_usage', 'disk_usage', 'crash_rate', 'cpu_consumption', 'ram_consumption'
]) AS metrics (metric)
LEFT JOIN pairs USING (metric)
GROUP BY metric
