-- Awareness, use and intent per brand and target for each project of wave 5, small samples masked.
WITH p AS (SELECT project_id AS pid, parent_profile_id FROM survey_projects WHERE wave_id = 5 AND wave_type_id = 1),
rel AS (
  SELECT p.pid, a.* FROM survey_answers a JOIN p ON a.project_id = p.pid
  UNION ALL
  SELECT p.pid, a.* FROM survey_answers a JOIN p ON a.project_id = p.parent_profile_id WHERE NOT a.boost
),
ro AS (SELECT rel.*, o.property_sys_name AS prop, o.option_sys_name AS opt FROM rel JOIN survey_options o USING (property_option_id)),
flags AS (
  SELECT pid, resp_id, bool_or(prop = 'SEX' AND opt = 'FEMALE') AS f, bool_or(prop = 'AGE' AND opt BETWEEN 'A30' AND 'A60') AS a3060,
         bool_or(prop = 'AGE' AND opt BETWEEN 'A25' AND 'A50') AS a2550 FROM ro GROUP BY ALL
),
mem AS (
  SELECT pid, resp_id, 'All' AS target FROM flags UNION ALL SELECT pid, resp_id, 'F30-60' FROM flags WHERE f AND a3060
  UNION ALL SELECT pid, resp_id, 'F25-50' FROM flags WHERE f AND a2550
),
w AS (SELECT project_id, resp_id, any_value(weight) AS weight FROM survey_weights GROUP BY ALL),
tb AS (SELECT pid, target, sum(w.weight) AS tu FROM mem JOIN w ON w.resp_id = mem.resp_id AND w.project_id = mem.pid GROUP BY ALL),
pairs AS (
  SELECT DISTINCT m.pid, m.target, r.project_id, r.resp_id, r.brand_id, r.prop, r.opt FROM ro r JOIN mem m ON m.pid = r.pid AND m.resp_id = r.resp_id
  WHERE r.prop IN ('BRAND_AWARE', 'BRAND_USE', 'BRAND_INTENT') AND r.brand_id IS NOT NULL
),
cells AS (SELECT pid, target, brand_id, prop, opt, sum(w.weight) AS universe, count(*) AS n FROM pairs JOIN w USING (project_id, resp_id) GROUP BY ALL),
g AS (
  SELECT a.pid, t.target, a.brand_id, a.prop, a.opt, a.universe AS au, c.universe, coalesce(c.n, 0) AS sample, tb.tu, ta.tu AS atu
  FROM cells a CROSS JOIN (VALUES ('All'), ('F30-60'), ('F25-50')) t(target)
  LEFT JOIN cells c ON c.pid = a.pid AND c.target = t.target AND c.brand_id = a.brand_id AND c.prop = a.prop AND c.opt = a.opt
  LEFT JOIN tb ON tb.pid = a.pid AND tb.target = t.target JOIN tb ta ON ta.pid = a.pid AND ta.target = 'All'
  WHERE a.target = 'All'
)
SELECT pid AS project_id, target, brand_id, prop AS property_sys_name, opt AS option_sys_name, sample,
       CASE WHEN sample >= 5 THEN universe END AS universe, CASE WHEN sample >= 5 THEN 100 * universe / tu END AS col_pct,
       CASE WHEN sample >= 5 THEN 100 * universe / au END AS row_pct,
       CASE WHEN sample >= 5 THEN 100 * (universe / tu) / (au / atu) END AS affinity, sample < 5 AS masked
FROM g
