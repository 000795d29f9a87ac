-- Volume and offsets per topic and day of arrival.
SELECT topic, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*) AS messages,
       count(*) FILTER (payload IS NULL) AS null_payloads,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (
    SELECT 'users-topic' AS topic, * FROM user_topic
    UNION ALL SELECT 'devices-topic', * FROM device_topic
    UNION ALL SELECT 'applications-topic', * FROM application_topic
    UNION ALL SELECT 'sentiments-topic', * FROM sentiment_topic
)
GROUP BY ALL
