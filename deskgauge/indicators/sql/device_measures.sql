-- The numbers in the stored tables of the device feed.
-- uses: avg_usage_by_model, risky_devices
SELECT table_name, group_key, date, unnest(map_keys(measures)) AS measure,
       unnest(map_values(measures)) AS amount
FROM (
    SELECT 'avg_usage_by_model', model, date,
           MAP {'avg_cpu_usage': avg_cpu_usage::DOUBLE, 'avg_ram_usage': avg_ram_usage::DOUBLE,
                'avg_disk_usage': avg_disk_usage::DOUBLE}
    FROM avg_usage_by_model
    UNION ALL
    SELECT 'risky_devices', device_id, date,
           MAP {'score_risk': score_risk::DOUBLE}
    FROM (SELECT device_id, date, max(score_risk) AS score_risk FROM risky_devices GROUP BY ALL)
) AS tables (table_name, group_key, date, measures)
WHERE group_key IS NOT NULL AND date IS NOT NULL
