-- Per feed and day, how many rows, messages, distinct records and natural keys there are.
-- uses: valid_users, valid_devices, valid_applications, valid_sentiments
WITH listed (feed, record_date, msg_offset, natural_key, record) AS (
    SELECT 'users', record_date, msg_offset, [id],
           json_array(*COLUMNS(* EXCLUDE (msg_offset, arrived_at, year, month)))
    FROM valid_users
    UNION ALL
    SELECT 'devices', record_date, msg_offset, [device_id, user_id],
           json_array(*COLUMNS(* EXCLUDE (msg_offset, arrived_at, year, month)))
    FROM valid_devices
    UNION ALL
    SELECT 'applications', record_date, msg_offset, [id, user_id],
           json_array(*COLUMNS(* EXCLUDE (msg_offset, arrived_at, year, month)))
    FROM valid_applications
    UNION ALL
    SELECT 'sentiments', record_date, msg_offset, [sentiment_id],
           json_array(*COLUMNS(* EXCLUDE (msg_offset, arrived_at, year, month)))
    FROM valid_sentiments
), per_key AS (
    SELECT feed, record_date, natural_key, count(*) AS row_count,
           count(DISTINCT msg_offset) AS messages, count(DISTINCT record) AS records
    FROM listed
    WHERE record_date IS NOT NULL
    GROUP BY ALL
)
SELECT feed, record_date, sum(row_count)::BIGINT AS row_count, sum(messages)::BIGINT AS messages,
       sum(records)::BIGINT AS records, count(*) AS natural_keys,
       count(*) FILTER (per_key.records > 1) AS conflicting_keys
FROM per_key
GROUP BY feed, record_date
