-- Every user record, valid or not, with its fields typed. Unreadable values are null.
SELECT
    msg_offset,
    arrived_at,
    id,
    user_name,
    full_name,
    department,
    job_title,
    CASE WHEN regexp_full_match(first_seen, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
          AND first_seen > '0001'
         THEN try_strptime(first_seen, '%Y-%m-%d %H:%M:%S') END AS first_seen,
    CASE WHEN regexp_full_match(last_seen, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
          AND last_seen > '0001'
         THEN try_strptime(last_seen, '%Y-%m-%d %H:%M:%S') END AS last_seen,
    try_cast(regexp_extract(total_active_days, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INT)
        AS total_active_days,
    try_cast(regexp_extract(number_of_days_since_last_seen, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INT)
        AS number_of_days_since_last_seen,
    CASE WHEN lower(trim(seen_on_windows, ' ')) IN ('t', 'true', 'y', 'yes', '1') THEN true
         WHEN lower(trim(seen_on_windows, ' ')) IN ('f', 'false', 'n', 'no', '0') THEN false
         END AS seen_on_windows,
    CASE WHEN lower(trim(seen_on_mac_os, ' ')) IN ('t', 'true', 'y', 'yes', '1') THEN true
         WHEN lower(trim(seen_on_mac_os, ' ')) IN ('f', 'false', 'n', 'no', '0') THEN false
         END AS seen_on_mac_os,
    user_uid,
    CASE WHEN regexp_full_match(record_date, '\d{4}-\d\d-\d\d') AND record_date > '0001'
         THEN try_cast(record_date AS DATE) END AS record_date,
    year,
    month
FROM user_feed
