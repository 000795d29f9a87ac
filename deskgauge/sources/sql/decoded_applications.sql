-- The text fields of every application message; all null unless it is a JSON object.
SELECT
    msg_offset,
    arrived_at,
    body IS NULL AS malformed,
    body ->> 'id' AS id,
    body ->> 'name' AS name,
    body ->> 'compagny' AS compagny,
    body ->> 'description' AS description,
    body ->> 'platform' AS platform,
    body ->> 'storage_policy' AS storage_policy,
    body ->> 'first_seen' AS first_seen,
    body ->> 'last_seen' AS last_seen,
    body ->> 'total_active_days' AS total_active_days,
    body ->> 'database_usage' AS database_usage,
    body ->> 'crash_rate' AS crash_rate,
    body ->> 'cpu_consumption' AS cpu_consumption,
    body ->> 'ram_consumption' AS ram_consumption,
    body ->> 'user_id' AS user_id,
    body ->> 'record_date' AS record_date,
    body ->> 'year' AS year,
    body ->> 'month' AS month
FROM (
    SELECT *, try(CASE WHEN json_type(decode(payload)) = 'OBJECT' THEN decode(payload) END) AS body
    FROM application_topic
)
