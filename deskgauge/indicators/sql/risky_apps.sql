-- Application records of January 2024 that raise at least two flags.
-- uses: valid_applications
SELECT id AS app_id, name, compagny, description, platform,
       if(cpu_consumption > 80, 1, 0) + if(ram_consumption > 80, 1, 0)
           + if(crash_rate > 0.3, 1, 0) AS score_risk,
       record_date AS date
FROM valid_applications
WHERE record_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' AND score_risk >= 2
