-- Application and model effects on the crash rate after ten alternating sweeps, or twenty steps.
-- uses: valid_applications, valid_devices
WITH RECURSIVE observed AS (
    SELECT id, model, crash_rate
    FROM valid_applications
    JOIN (
        SELECT user_id, record_date, min(model) AS model
        FROM valid_devices
        GROUP BY ALL
        HAVING count(DISTINCT model) = 1
    ) USING (user_id, record_date)
    WHERE crash_rate IS NOT NULL
), sides AS (
    SELECT 'application' AS kind, id AS factor, model AS other, crash_rate FROM observed
    UNION ALL SELECT 'model', model, id, crash_rate FROM observed
), effects (step, kind, factor, observations, raw_mean, effect) AS (
    SELECT DISTINCT 0, 'model', model, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM observed
    UNION ALL
    SELECT step + 1, s.kind, s.factor, count(*), avg(crash_rate), avg(crash_rate - effect)
    FROM effects AS e JOIN sides AS s ON s.other = e.factor AND s.kind <> e.kind
    WHERE step < 20
    GROUP BY ALL
)
SELECT * EXCLUDE (step) FROM effects WHERE step IN (19, 20)
