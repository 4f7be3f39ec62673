-- REGION answers across four overlapping targets with small samples masked.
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
men AS (SELECT resp_id FROM ro GROUP BY resp_id HAVING bool_or(prop = 'SEX' AND opt = 'MALE')),
cinema AS (SELECT resp_id FROM ro GROUP BY resp_id HAVING bool_or(prop = 'LEISURE' AND opt = 'CINEMA')),
mem AS (
  SELECT resp_id, 'All' AS target FROM everyone UNION ALL SELECT resp_id, 'F25-54' FROM f2554
  UNION ALL SELECT resp_id, 'Men' FROM men UNION ALL SELECT resp_id, 'Cinema' FROM cinema
),
pairs AS (SELECT DISTINCT m.target, r.project_id, r.resp_id, r.opt FROM ro r JOIN mem m USING (resp_id) WHERE r.prop = 'REGION'),
cells AS (SELECT target, opt, sum(w.weight) AS universe, count(*) AS sample FROM pairs JOIN w USING (project_id, resp_id) GROUP BY ALL),
tb AS (SELECT m.target, sum(w.weight) AS tu FROM mem m JOIN w ON w.resp_id = m.resp_id AND w.project_id = (SELECT project_id FROM p) GROUP BY ALL),
allc AS (SELECT opt, universe AS all_u FROM cells WHERE target = 'All'),
allt AS (SELECT tu AS all_tu FROM tb WHERE target = 'All'),
tg AS (SELECT 'All' AS target UNION ALL SELECT 'F25-54' UNION ALL SELECT 'Men' UNION ALL SELECT 'Cinema'),
g AS (
  SELECT tg.target, allc.opt, allc.all_u, c.universe, coalesce(c.sample, 0) AS sample, tb.tu, allt.all_tu
  FROM allc CROSS JOIN tg CROSS JOIN allt LEFT JOIN cells c ON c.target = tg.target AND c.opt = allc.opt
  LEFT JOIN tb ON tb.target = tg.target
)
SELECT target, opt AS option_sys_name, sample,
       CASE WHEN sample >= 5 THEN universe END AS universe,
       CASE WHEN sample >= 5 THEN 100 * universe / tu END AS col_pct,
       CASE WHEN sample >= 5 THEN 100 * universe / all_u END AS row_pct,
       CASE WHEN sample >= 5 THEN (100 * universe / tu) / (100 * all_u / all_tu) * 100 END AS affinity,
       sample < 5 AS masked
FROM g
