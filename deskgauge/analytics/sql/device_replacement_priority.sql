-- January's risky devices in order, marking those that December listed as of 2024-01-15.
-- uses: valid_devices, risky_devices
SELECT *, row_number() OVER (ORDER BY max_score DESC, risky_days DESC, device_id) AS priority
FROM (
    SELECT device_id, max(score_risk) AS max_score, count(DISTINCT date) AS risky_days,
           max(date) AS last_risky_date,
           device_id IN (
               SELECT device_id
               FROM valid_devices
               WHERE record_date BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
                 AND if(NOT is_encrypted, 1, 0) + if(DATE '2024-01-15' - last_boot::DATE > 90, 1, 0)
                     + if(cpu_usage > 85, 1, 0) + if(ram_usage > 85, 1, 0) >= 2
           ) AS listed_before
    FROM risky_devices
    GROUP BY device_id
)
