-- Mean daily universe and sample of the panel for All and W25-54.
WITH panel AS (
  SELECT resp_id, date, any_value(weight) AS weight, any_value(sex) AS sex, any_value(age) AS age
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
targets AS (SELECT 'All' AS target UNION ALL SELECT 'W25-54')
SELECT t.target, sum(p.weight) / 28 / 1000 AS universe000, count(*) / 28.0 AS sample
FROM panel p JOIN targets t ON t.target = 'All' OR (p.sex = 2 AND p.age BETWEEN 25 AND 54) GROUP BY t.target
