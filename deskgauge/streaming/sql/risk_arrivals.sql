-- The arrivals of the feeds behind the user risk score.
-- uses: arrivals
SELECT *, 3 AS feeds FROM arrivals WHERE feed <> 'sentiments'
