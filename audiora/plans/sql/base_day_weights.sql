-- Base-day panel rows of the period (its middle date) and of each week (its Thursday).
WITH panel AS (
  SELECT resp_id, date, any_value(weight) AS weight, any_value(household_weight) AS household_weight
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
slices AS (
  SELECT 'period' AS slice, DATE '2026-03-15' AS base_date
  UNION ALL SELECT '2026-03-02', DATE '2026-03-05' UNION ALL SELECT '2026-03-09', DATE '2026-03-12'
  UNION ALL SELECT '2026-03-16', DATE '2026-03-19' UNION ALL SELECT '2026-03-23', DATE '2026-03-26'
)
SELECT s.slice, s.base_date, p.resp_id, p.weight, p.household_weight FROM slices s JOIN panel p ON p.date = s.base_date
