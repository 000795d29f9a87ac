-- The arrivals of all four feeds.
-- uses: arrivals
SELECT *, 4 AS feeds FROM arrivals
