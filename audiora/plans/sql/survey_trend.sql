-- CATEGORY_USE answers of category 501 across waves 1 to 6, null where a wave lacks the cell.
WITH p AS (SELECT project_id, parent_profile_id, wave_id FROM survey_projects WHERE category_id = 501 AND wave_type_id = 1 AND wave_id BETWEEN 1 AND 6),
rel AS (
  SELECT p.wave_id, a.* FROM survey_answers a JOIN p ON a.project_id = p.project_id
  UNION ALL
  SELECT p.wave_id, a.* FROM survey_answers a JOIN p ON a.project_id = p.parent_profile_id WHERE NOT a.boost
),
ro AS (SELECT rel.*, o.property_sys_name AS prop, o.option_sys_name AS opt FROM rel JOIN survey_options o USING (property_option_id)),
w AS (SELECT project_id, resp_id, any_value(weight) AS weight FROM survey_weights GROUP BY ALL),
pairs AS (SELECT DISTINCT wave_id, project_id, resp_id, opt FROM ro WHERE prop = 'CATEGORY_USE' AND category_id = 501),
cells AS (SELECT wave_id, opt, sum(w.weight) AS universe, count(*) AS sample FROM pairs JOIN w USING (project_id, resp_id) GROUP BY ALL),
people AS (SELECT DISTINCT wave_id, resp_id FROM ro),
wb AS (
  SELECT p.wave_id, sum(w.weight) AS wave_universe, count(w.resp_id) AS wave_sample
  FROM p JOIN people USING (wave_id) JOIN w ON w.project_id = p.project_id AND w.resp_id = people.resp_id GROUP BY p.wave_id
),
opts AS (SELECT DISTINCT opt FROM cells),
waves AS (SELECT DISTINCT wave_id FROM p)
SELECT waves.wave_id, opts.opt AS option_sys_name, c.universe, c.sample, 100 * c.universe / wb.wave_universe AS col_pct,
       wb.wave_universe, wb.wave_sample
FROM waves CROSS JOIN opts LEFT JOIN cells c ON c.wave_id = waves.wave_id AND c.opt = opts.opt LEFT JOIN wb ON wb.wave_id = waves.wave_id
