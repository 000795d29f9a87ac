-- The arrivals of the feeds behind the satisfaction scores.
-- uses: arrivals
SELECT *, 3 AS feeds FROM arrivals WHERE feed <> 'applications'
