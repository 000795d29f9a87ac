-- Models and applications ranked by the excess of negative days among those exposed to them.
-- uses: valid_sentiments, valid_devices, valid_applications
WITH answered AS (
    SELECT user_id, record_date, min(score_sentiment) <= 2 AS negative,
           count(*) OVER () AS all_days,
           sum((min(score_sentiment) <= 2)::INT) OVER () AS all_negative
    FROM valid_sentiments
    WHERE record_date IS NOT NULL AND score_sentiment IS NOT NULL
    GROUP BY user_id, record_date
), exposure AS (
    SELECT kind, factor, count(*) AS exposed_days, count(*) FILTER (negative) AS negative_days,
           all_days, all_negative
    FROM answered
    JOIN (
        SELECT 'model' AS kind, model AS factor, user_id, record_date FROM valid_devices
        UNION SELECT 'application', name, user_id, record_date FROM valid_applications
    ) USING (user_id, record_date)
    WHERE factor IS NOT NULL
    GROUP BY ALL
)
SELECT kind, factor, exposed_days, negative_days, negative_days / exposed_days AS negative_rate,
       (all_negative - negative_days) / nullif(all_days - exposed_days, 0) AS other_rate,
       row_number() OVER (
           PARTITION BY kind
           ORDER BY negative_days * all_days - exposed_days * all_negative DESC, factor
       ) AS place
FROM exposure
