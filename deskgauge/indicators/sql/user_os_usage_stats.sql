-- The daily share of user records seen on Windows and on macOS.
-- uses: valid_users
SELECT *, windows_count / total_users AS windows_usage_rate,
       mac_count / total_users AS mac_usage_rate
FROM (
    SELECT record_date AS date, count(*) FILTER (seen_on_windows) AS windows_count,
           count(*) FILTER (seen_on_mac_os) AS mac_count, count(*) AS total_users
    FROM valid_users
    GROUP BY ALL
)
