-- The text fields of every user message; all null unless it is a JSON object.
SELECT
    msg_offset,
    arrived_at,
    body IS NULL AS malformed,
    body ->> 'id' AS id,
    body ->> 'user_name' AS user_name,
    body ->> 'full_name' AS full_name,
    body ->> 'department' AS department,
    body ->> 'job_title' AS job_title,
    body ->> 'first_seen' AS first_seen,
    body ->> 'last_seen' AS last_seen,
    body ->> 'total_active_days' AS total_active_days,
    body ->> 'number_of_days_since_last_seen' AS number_of_days_since_last_seen,
    body ->> 'seen_on_windows' AS seen_on_windows,
    body ->> 'seen_on_mac_os' AS seen_on_mac_os,
    body ->> 'user_uid' AS user_uid,
    body ->> 'record_date' AS record_date,
    body ->> 'year' AS year,
    body ->> 'month' AS month
FROM (
    SELECT *, try(CASE WHEN json_type(decode(payload)) = 'OBJECT' THEN decode(payload) END) AS body
    FROM user_topic
)
