-- The number of rows per feed and outcome of validation.
-- uses: typed_users, typed_devices, typed_applications, typed_sentiments
SELECT feed,
       CASE WHEN coalesce(trim(own_id, ' '), '') = '' THEN 'missing_id'
            WHEN coalesce(trim(owner, ' '), '') = '' THEN 'missing_user'
            WHEN in_order IS NULL THEN 'bad_timestamp'
            WHEN NOT in_order THEN 'bad_order'
            WHEN record_date IS NULL THEN 'kept_undated'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count
FROM (
    SELECT 'users', id, user_uid, first_seen < last_seen, record_date FROM typed_users
    UNION ALL SELECT 'devices', device_id, user_id, true, record_date FROM typed_devices
    UNION ALL SELECT 'applications', id, user_id, first_seen < last_seen, record_date
        FROM typed_applications
    UNION ALL SELECT 'sentiments', sentiment_id, user_id, true, record_date FROM typed_sentiments
) AS records (feed, own_id, owner, in_order, record_date)
GROUP BY ALL
