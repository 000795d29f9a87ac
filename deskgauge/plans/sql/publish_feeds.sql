-- How many published messages hold each value of each member.
-- uses: csv_records
SELECT feed || '-topic' AS topic, field, coalesce(cell, '') AS field_value, count(*) AS messages
FROM (SELECT feed, unnest(header) AS field, unnest(cells) AS cell FROM csv_records)
WHERE field IS NOT NULL AND feed IN ('users', 'devices', 'applications', 'sentiments')
GROUP BY ALL
