-- Weighted F25-54 respondents with a 0/1 main use of brand 1101.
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
hit AS (SELECT DISTINCT resp_id FROM ro WHERE prop = 'BRAND_USE' AND opt = 'MAIN' AND brand_id = 1101)
SELECT f.resp_id, w.weight, CAST(CASE WHEN h.resp_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS response
FROM f2554 f JOIN w ON w.resp_id = f.resp_id AND w.project_id = (SELECT project_id FROM p)
LEFT JOIN hit h ON h.resp_id = f.resp_id
