-- Every record of the CSV exports as a list of cells, beside its file's header.
WITH lines AS (
    SELECT file_id, feed, arrived_at, unnest(records) AS line,
           generate_subscripts(records, 1) AS number
    FROM (
        SELECT *, regexp_extract_all(content, '("[^"]*"|[^"\r\n])+') AS records FROM export_files
    )
), split AS (
    SELECT * EXCLUDE (line), [
        CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS cells
    FROM lines
)
SELECT record.* EXCLUDE (number), top.cells AS header
FROM split AS record JOIN split AS top USING (file_id)
WHERE top.number = 1 AND record.number > 1
