-- Peak CPU loads beyond Tukey's upper fence of their model and day.
-- uses: valid_devices
WITH peaks AS (
    SELECT device_id, model, record_date AS date, max(cpu_usage) AS cpu_usage
    FROM valid_devices
    WHERE cpu_usage IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM peaks
JOIN (
    SELECT model, date, quantile_cont(cpu_usage, 0.25) AS q1,
           quantile_cont(cpu_usage, 0.75) AS q3, count(*) AS peers
    FROM peaks
    GROUP BY ALL
) USING (model, date)
WHERE cpu_usage - (q3 + 1.5 * (q3 - q1)) > 1e-9
