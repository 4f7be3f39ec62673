-- Column percent, row percent and affinity of the crosstab cells with column totals.
WITH p AS (SELECT project_id, parent_profile_id FROM survey_projects WHERE wave_id = 5 AND category_id = 501 AND wave_type_id = 1),
rel AS (
  SELECT a.* FROM survey_answers a JOIN p ON a.project_id = p.project_id
  UNION ALL
  SELECT a.* FROM survey_answers a JOIN p ON a.project_id = p.parent_profile_id WHERE NOT a.boost
),
ro AS (SELECT rel.*, o.property_sys_name AS prop, o.option_sys_name AS opt FROM rel JOIN survey_options o USING (property_option_id)),
f2554 AS (
  SELECT resp_id FROM ro GROUP BY resp_id
  HAVING bool_or(prop = 'SEX' AND opt = 'FEMALE') AND bool_or(prop = 'AGE' AND opt BETWEEN 'A25' AND 'A50')
),
everyone AS (SELECT DISTINCT resp_id FROM ro),
w AS (SELECT project_id, resp_id, any_value(weight) AS weight FROM survey_weights GROUP BY ALL),
np AS (SELECT count(*) AS n FROM p),
own AS (
  SELECT DISTINCT a.*, o.property_sys_name AS prop, o.option_sys_name AS opt
  FROM survey_answers a JOIN p USING (project_id) JOIN survey_options o USING (property_option_id) WHERE NOT a.boost
),
cells AS (
  SELECT r.opt AS row_option, c.opt AS column_option, sum(w.weight) AS weight_sum
  FROM own r JOIN own c ON c.project_id = r.project_id AND c.resp_id = r.resp_id
  JOIN f2554 q ON q.resp_id = r.resp_id JOIN w ON w.project_id = r.project_id AND w.resp_id = r.resp_id
  WHERE r.prop = 'CATEGORY_USE' AND c.prop = 'BRAND_USE' GROUP BY ALL
),
ix AS (
  SELECT *, sum(weight_sum) OVER (PARTITION BY column_option) AS ct, sum(weight_sum) OVER (PARTITION BY row_option) AS rt,
         sum(weight_sum) OVER () AS g FROM cells
)
SELECT row_option, column_option, weight_sum, 100 * weight_sum / ct AS col_pct, 100 * weight_sum / rt AS row_pct,
       100 * (100 * weight_sum / ct) / (100 * rt / g) AS affinity
FROM ix
UNION ALL
SELECT 'Total', column_option, sum(weight_sum), 100.0, CAST(NULL AS DOUBLE), 100.0 FROM cells GROUP BY column_option
