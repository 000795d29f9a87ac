-- The text fields of every device message; all null unless it is a JSON object.
SELECT
    msg_offset,
    arrived_at,
    body IS NULL AS malformed,
    body ->> 'device_id' AS device_id,
    body ->> 'hostname' AS hostname,
    body ->> 'os' AS os,
    body ->> 'model' AS model,
    body ->> 'cpu_usage' AS cpu_usage,
    body ->> 'ram_usage' AS ram_usage,
    body ->> 'disk_usage' AS disk_usage,
    body ->> 'last_boot' AS last_boot,
    body ->> 'is_encrypted' AS is_encrypted,
    body ->> 'user_id' AS user_id,
    body ->> 'record_date' AS record_date,
    body ->> 'year' AS year,
    body ->> 'month' AS month
FROM (
    SELECT *, try(CASE WHEN json_type(decode(payload)) = 'OBJECT' THEN decode(payload) END) AS body
    FROM device_topic
)
