-- The five heaviest applications of every day.
-- uses: valid_applications
SELECT record_date,
       row_number() OVER (
           PARTITION BY record_date ORDER BY round(total_consumption, 6) DESC, name
       )::INT AS place,
       name, total_consumption
FROM (
    SELECT name, record_date, avg(cpu_consumption + ram_consumption) AS total_consumption
    FROM valid_applications
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY place <= 5
