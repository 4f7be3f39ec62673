-- LEISURE options and the 'Culture' net among F25-54 of the wave-5 category-501 project.
WITH p AS (SELECT project_id, parent_profile_id FROM survey_projects WHERE wave_id = 5 AND category_id = 501 AND wave_type_id = 1),
rel AS (
  SELECT a.* FROM survey_answers a JOIN p ON a.project_id = p.project_id
  UNION ALL
  SELECT a.* FROM survey_answers a JOIN p ON a.project_id = p.parent_profile_id WHERE NOT a.boost
),
ro AS (SELECT rel.*, o.property_sys_name AS prop, o.option_sys_name AS opt FROM rel JOIN survey_options o USING (property_option_id)),
q AS (
  SELECT resp_id FROM ro GROUP BY resp_id
  HAVING bool_or(prop = 'SEX' AND opt = 'FEMALE') AND bool_or(prop = 'AGE' AND opt BETWEEN 'A25' AND 'A50')
),
cells AS (
  SELECT project_id, resp_id, opt AS cell FROM ro WHERE prop = 'LEISURE'
  UNION ALL
  SELECT project_id, resp_id, 'Culture' FROM ro WHERE prop = 'LEISURE' AND opt IN ('CINEMA', 'MUSEUMS')
),
pairs AS (SELECT DISTINCT c.project_id, c.resp_id, c.cell FROM cells c JOIN q USING (resp_id)),
w AS (SELECT project_id, resp_id, any_value(weight) AS weight FROM survey_weights GROUP BY ALL)
SELECT cell, sum(w.weight) / 1 AS universe, count(*) AS sample
FROM pairs JOIN w USING (project_id, resp_id) GROUP BY cell
