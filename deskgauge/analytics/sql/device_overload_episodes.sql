-- Runs of at least three overloaded days among a device's reported days.
-- uses: valid_devices
WITH days AS (
    SELECT device_id, record_date, max(cpu_usage) AS cpu, max(ram_usage) AS ram,
           count(*) FILTER (cpu_usage > 85 OR ram_usage > 85) > 0 AS overloaded
    FROM valid_devices
    WHERE record_date IS NOT NULL
    GROUP BY device_id, record_date
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY record_date DESC) AS age,
           row_number() OVER (PARTITION BY device_id, overloaded ORDER BY record_date DESC) AS step
    FROM days
)
SELECT device_id, min(record_date) AS start_date, max(record_date) AS end_date,
       count(*) AS overloaded_days, max(cpu) AS peak_cpu, max(ram) AS peak_ram,
       min(age) = 1 AS ongoing
FROM runs
WHERE overloaded
GROUP BY device_id, age - step
HAVING count(*) >= 3
