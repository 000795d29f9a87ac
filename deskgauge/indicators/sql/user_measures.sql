-- The numbers in the stored tables of the user feed.
-- uses: user_activity_by_department, user_os_usage_stats
SELECT table_name, group_key, date, unnest(map_keys(measures)) AS measure,
       unnest(map_values(measures)) AS amount
FROM (
    SELECT 'user_activity_by_department', department, date,
           MAP {'total_active_users': total_active_users::DOUBLE,
                'avg_active_days': avg_active_days::DOUBLE}
    FROM user_activity_by_department
    UNION ALL
    SELECT 'user_os_usage_stats', '', date,
           MAP {'windows_count': windows_count::DOUBLE, 'mac_count': mac_count::DOUBLE,
                'total_users': total_users::DOUBLE,
                'windows_usage_rate': windows_usage_rate::DOUBLE,
                'mac_usage_rate': mac_usage_rate::DOUBLE}
    FROM user_os_usage_stats
) AS tables (table_name, group_key, date, measures)
WHERE group_key IS NOT NULL AND date IS NOT NULL
