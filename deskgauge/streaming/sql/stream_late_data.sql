-- Accepted and late rows per feed and day.
-- uses: all_arrivals as gated, lateness
SELECT feed, record_date, count(*) FILTER (NOT late) AS accepted_rows,
       count(*) FILTER (late) AS late_rows, closed
FROM lateness
GROUP BY ALL
