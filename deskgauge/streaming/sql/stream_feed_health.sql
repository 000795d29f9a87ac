-- Message counts per feed in one-hour windows that start every quarter of an hour.
-- uses: decoded_users as user_feed, decoded_devices as device_feed
-- uses: decoded_applications as application_feed, decoded_sentiments as sentiment_feed
-- uses: valid_users, valid_devices, valid_applications, valid_sentiments
WITH checked AS (
    SELECT 'users' AS feed, m.arrived_at, malformed, v.msg_offset, v.record_date
    FROM user_feed AS m LEFT JOIN valid_users AS v ON v.msg_offset = m.msg_offset
    UNION ALL
    SELECT 'devices' AS feed, m.arrived_at, malformed, v.msg_offset, v.record_date
    FROM device_feed AS m LEFT JOIN valid_devices AS v ON v.msg_offset = m.msg_offset
    UNION ALL
    SELECT 'applications' AS feed, m.arrived_at, malformed, v.msg_offset, v.record_date
    FROM application_feed AS m LEFT JOIN valid_applications AS v ON v.msg_offset = m.msg_offset
    UNION ALL
    SELECT 'sentiments' AS feed, m.arrived_at, malformed, v.msg_offset, v.record_date
    FROM sentiment_feed AS m LEFT JOIN valid_sentiments AS v ON v.msg_offset = m.msg_offset
), placed AS (
    SELECT *, arrived_at AT TIME ZONE 'UTC' AS arrival, unnest([0, 15, 30, 45]) AS back FROM checked
)
SELECT feed, time_bucket(INTERVAL 15 MINUTE, arrival) - to_minutes(back) AS window_start,
       count(*) AS messages, count(*) FILTER (malformed) AS malformed,
       count(*) FILTER (NOT malformed AND msg_offset IS NULL) AS invalid,
       count(*) FILTER (record_date < arrival::DATE) AS delayed
FROM placed
GROUP BY 1, 2
