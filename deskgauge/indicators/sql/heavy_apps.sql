-- The five application days with the highest combined consumption.
-- uses: valid_applications
SELECT *
FROM (
    SELECT name, record_date, avg(cpu_consumption + ram_consumption) AS total_consumption
    FROM valid_applications
    GROUP BY ALL
)
ORDER BY round(total_consumption, 6) DESC NULLS LAST, name NULLS LAST, record_date NULLS LAST
LIMIT 5
