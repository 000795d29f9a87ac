-- Load per operating system and band of days since the last boot.
-- uses: valid_devices
SELECT os,
       CASE WHEN uptime > 90 THEN 91 WHEN uptime >= 30 THEN 30 WHEN uptime >= 7 THEN 7
            WHEN uptime >= 1 THEN 1 ELSE 0 END AS uptime_from_days,
       count(*) AS readings, avg(cpu_usage) AS avg_cpu_usage, avg(ram_usage) AS avg_ram_usage,
       count(*) FILTER (cpu_usage > 85 OR ram_usage > 85) / count(*) AS overloaded_share
FROM (SELECT *, record_date - last_boot::DATE AS uptime FROM valid_devices)
WHERE uptime >= 0
GROUP BY ALL
