-- Combinations of January 2024 that raise at least two flags.
-- uses: user_risk_combinations
SELECT *
FROM user_risk_combinations
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' AND score_risk >= 2
