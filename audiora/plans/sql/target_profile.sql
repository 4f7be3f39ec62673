-- REGION, INCOME and TV_FREQ answers as percent of F25-54, and F25-54 as percent of all.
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
pairs AS (SELECT DISTINCT r.project_id, r.resp_id, r.prop, r.opt FROM ro r JOIN f2554 USING (resp_id) WHERE r.prop IN ('REGION', 'INCOME', 'TV_FREQ')),
cells AS (SELECT prop, opt, sum(w.weight) AS universe, count(*) AS sample FROM pairs JOIN w USING (project_id, resp_id) GROUP BY ALL),
tu AS (SELECT sum(w.weight) AS tu FROM f2554 JOIN w ON w.resp_id = f2554.resp_id AND w.project_id = (SELECT project_id FROM p)),
au AS (SELECT sum(w.weight) AS au FROM everyone JOIN w ON w.resp_id = everyone.resp_id AND w.project_id = (SELECT project_id FROM p))
SELECT prop AS property_sys_name, opt AS option_sys_name, universe, sample, 100 * universe / tu AS pct_of_target, 100 * tu / au AS target_pct
FROM cells CROSS JOIN tu CROSS JOIN au
