-- Every device record, valid or not, with its fields typed. Unreadable values are null.
SELECT
    msg_offset,
    arrived_at,
    device_id,
    hostname,
    os,
    model,
    CASE WHEN regexp_full_match(cpu_usage, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(cpu_usage AS DOUBLE))
         THEN try_cast(cpu_usage AS DOUBLE) END AS cpu_usage,
    CASE WHEN regexp_full_match(ram_usage, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(ram_usage AS DOUBLE))
         THEN try_cast(ram_usage AS DOUBLE) END AS ram_usage,
    CASE WHEN regexp_full_match(disk_usage, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(disk_usage AS DOUBLE))
         THEN try_cast(disk_usage AS DOUBLE) END AS disk_usage,
    CASE WHEN regexp_full_match(last_boot, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
          AND last_boot > '0001'
         THEN try_strptime(last_boot, '%Y-%m-%d %H:%M:%S') END AS last_boot,
    CASE WHEN lower(trim(is_encrypted, ' ')) IN ('t', 'true', 'y', 'yes', '1') THEN true
         WHEN lower(trim(is_encrypted, ' ')) IN ('f', 'false', 'n', 'no', '0') THEN false
         END AS is_encrypted,
    user_id,
    CASE WHEN regexp_full_match(record_date, '\d{4}-\d\d-\d\d') AND record_date > '0001'
         THEN try_cast(record_date AS DATE) END AS record_date,
    year,
    month
FROM device_feed
