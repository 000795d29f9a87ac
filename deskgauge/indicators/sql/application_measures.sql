-- The numbers in the stored tables of the application feed.
-- uses: sum_crash_rate, app_usage_stats, app_crash_stats, heavy_apps, risky_apps
SELECT table_name, group_key, date, unnest(map_keys(measures)) AS measure,
       unnest(map_values(measures)) AS amount
FROM (
    SELECT 'sum_crash_rate', id, date,
           MAP {'sum_crash_rate': sum_crash_rate::DOUBLE}
    FROM sum_crash_rate
    UNION ALL
    SELECT 'app_usage_stats', name, record_date,
           MAP {'total_days_used': total_days_used::DOUBLE}
    FROM app_usage_stats
    UNION ALL
    SELECT 'app_crash_stats', name, record_date,
           MAP {'avg_crash_rate': avg_crash_rate::DOUBLE}
    FROM app_crash_stats
    UNION ALL
    SELECT 'heavy_apps', name, record_date,
           MAP {'total_consumption': total_consumption::DOUBLE}
    FROM heavy_apps
    UNION ALL
    SELECT 'risky_apps', app_id, date,
           MAP {'score_risk': score_risk::DOUBLE}
    FROM (SELECT app_id, date, max(score_risk) AS score_risk FROM risky_apps GROUP BY ALL)
) AS tables (table_name, group_key, date, measures)
WHERE group_key IS NOT NULL AND date IS NOT NULL
