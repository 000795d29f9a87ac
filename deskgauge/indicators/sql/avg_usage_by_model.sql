-- Mean usage per device model and day.
-- uses: valid_devices
SELECT model, record_date AS date, avg(cpu_usage) AS avg_cpu_usage,
       avg(ram_usage) AS avg_ram_usage, avg(disk_usage) AS avg_disk_usage
FROM valid_devices
GROUP BY ALL
