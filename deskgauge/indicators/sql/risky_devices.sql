-- Device readings of January 2024 that raise at least two flags as of 2024-02-15.
-- uses: valid_devices
SELECT device_id, hostname, os, model,
       if(NOT is_encrypted, 1, 0) + if(DATE '2024-02-15' - last_boot::DATE > 90, 1, 0)
           + if(cpu_usage > 85, 1, 0) + if(ram_usage > 85, 1, 0) AS score_risk,
       record_date AS date
FROM valid_devices
WHERE record_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' AND score_risk >= 2
