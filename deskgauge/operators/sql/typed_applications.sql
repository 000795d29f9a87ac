-- Every application record, valid or not, with its fields typed. Unreadable values are null.
SELECT
    msg_offset,
    arrived_at,
    id,
    name,
    compagny,
    description,
    platform,
    storage_policy,
    CASE WHEN regexp_full_match(first_seen, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
          AND first_seen > '0001'
         THEN try_strptime(first_seen, '%Y-%m-%d %H:%M:%S') END AS first_seen,
    CASE WHEN regexp_full_match(last_seen, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
          AND last_seen > '0001'
         THEN try_strptime(last_seen, '%Y-%m-%d %H:%M:%S') END AS last_seen,
    try_cast(regexp_extract(total_active_days, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INT)
        AS total_active_days,
    CASE WHEN regexp_full_match(database_usage, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(database_usage AS DOUBLE))
         THEN try_cast(database_usage AS DOUBLE) END AS database_usage,
    CASE WHEN regexp_full_match(crash_rate, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(crash_rate AS DOUBLE))
         THEN try_cast(crash_rate AS DOUBLE) END AS crash_rate,
    CASE WHEN regexp_full_match(cpu_consumption, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(cpu_consumption AS DOUBLE))
         THEN try_cast(cpu_consumption AS DOUBLE) END AS cpu_consumption,
    CASE WHEN regexp_full_match(ram_consumption, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(ram_consumption AS DOUBLE))
         THEN try_cast(ram_consumption AS DOUBLE) END AS ram_consumption,
    user_id,
    CASE WHEN regexp_full_match(record_date, '\d{4}-\d\d-\d\d') AND record_date > '0001'
         THEN try_cast(record_date AS DATE) END AS record_date,
    year,
    month
FROM application_feed
