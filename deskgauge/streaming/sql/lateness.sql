-- Whether each row of the relation "gated" is late, and whether its day is closed in the end.
-- "gated" has the columns of "arrivals" and the number of its feeds.
WITH progress AS (
    SELECT day.delivery, feed, feeds, max(record_date) AS newest
    FROM (SELECT delivery FROM gated UNION SELECT 'infinity'::DATE) AS day
    JOIN (SELECT DISTINCT * EXCLUDE (msg_offset) FROM gated) AS seen ON seen.delivery < day.delivery
    GROUP BY ALL
), cutoffs AS (
    SELECT delivery, min(newest) - INTERVAL 10 MINUTE AS cutoff
    FROM progress
    GROUP BY ALL
    HAVING count(*) = max(feeds)
)
SELECT feed, msg_offset, record_date, coalesce(record_date < cutoff, false) AS late,
       coalesce(record_date < (SELECT cutoff FROM cutoffs WHERE isinf(delivery)), false) AS closed
FROM gated LEFT JOIN cutoffs USING (delivery)
