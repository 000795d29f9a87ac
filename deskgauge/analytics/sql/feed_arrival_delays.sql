-- Records per feed and number of days between their date and their arrival.
-- uses: arrivals
SELECT feed, (delivery - record_date)::INT AS delay_days, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY feed ORDER BY delay_days)
           / sum(count(*)) OVER (PARTITION BY feed) AS share_arrived
FROM arrivals
GROUP BY feed, delay_days
