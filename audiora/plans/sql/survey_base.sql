-- Sample and universe of F25-54 in each wave-5 project taken alone.
WITH p AS (SELECT project_id, parent_profile_id FROM survey_projects WHERE wave_id = 5 AND wave_type_id = 1),
rel AS (
  SELECT p.project_id AS scope, a.resp_id, a.property_option_id FROM survey_answers a JOIN p ON a.project_id = p.project_id
  UNION ALL
  SELECT p.project_id, a.resp_id, a.property_option_id FROM survey_answers a JOIN p ON a.project_id = p.parent_profile_id WHERE NOT a.boost
),
ro AS (SELECT rel.*, o.property_sys_name AS prop, o.option_sys_name AS opt FROM rel JOIN survey_options o USING (property_option_id)),
q AS (
  SELECT scope, resp_id FROM ro GROUP BY scope, resp_id
  HAVING bool_or(prop = 'SEX' AND opt = 'FEMALE') AND bool_or(prop = 'AGE' AND opt BETWEEN 'A25' AND 'A50')
),
w AS (SELECT project_id, resp_id, any_value(weight) AS weight FROM survey_weights GROUP BY ALL)
SELECT p.project_id, count(w.resp_id) AS sample, coalesce(sum(w.weight), 0) / 1 AS universe
FROM p LEFT JOIN q ON q.scope = p.project_id
LEFT JOIN w ON w.project_id = p.project_id AND w.resp_id = q.resp_id
GROUP BY p.project_id
