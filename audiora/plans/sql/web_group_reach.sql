-- Unduplicated reach of overlapping website groups by type of use.
WITH web AS (SELECT DISTINCT media_id FROM media_catalog WHERE kind = 'web'),
panel AS (
  SELECT resp_id, date, any_value(weight) AS weight
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
ses AS (
  SELECT DISTINCT session_id, resp_id, media_id, contacts, use_type,
         CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e
  FROM media_sessions WHERE end_ts IS NOT NULL AND end_ts > start_ts AND media_id IN (SELECT media_id FROM web)
),
days AS (
  SELECT session_id, resp_id, media_id, contacts, use_type, CAST(floor((s - 18000) / 86400) AS BIGINT) AS start_dn,
         unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT), CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn
  FROM ses
),
counted AS (
  SELECT d.*, DATE '1970-01-01' + CAST(d.dn AS INTEGER) AS date FROM days d
  JOIN panel p ON p.resp_id = d.resp_id AND p.date = DATE '1970-01-01' + CAST(d.dn AS INTEGER)
),
daily AS (
  SELECT resp_id, media_id, date, sum(CASE WHEN dn = start_dn THEN coalesce(contacts, 0) ELSE 0 END) AS c
  FROM counted GROUP BY ALL
),
grp AS (
  SELECT media_id, 'portals' AS group_name FROM media_catalog WHERE kind = 'web' AND suffix(name, '.portal')
  UNION ALL SELECT media_id, 'portals_sites' FROM media_catalog WHERE kind = 'web' AND (suffix(name, '.portal') OR suffix(name, '.site'))
  UNION ALL SELECT media_id, 'themes_60_67' FROM media_catalog WHERE kind = 'web' AND theme_id BETWEEN 60 AND 67
),
uses AS (SELECT * FROM (VALUES ('desktop_mobile', 1), ('desktop_mobile', 2), ('desktop_mobile', 3), ('desktop', 1), ('mobile', 2), ('mobile', 3)) v(use_types, use_type)),
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
pp AS (SELECT DISTINCT group_name, use_types, resp_id FROM counted JOIN grp USING (media_id) JOIN uses USING (use_type)),
r AS (SELECT group_name, use_types, sum(weight) AS w FROM pp JOIN base USING (resp_id) GROUP BY ALL)
SELECT group_name, use_types, coalesce(w, 0) / 1000 AS reach000, 100 * coalesce(w, 0) / (SELECT sum(weight) FROM base) AS reach_pct
FROM (VALUES ('portals'), ('portals_sites'), ('themes_60_67')) g(group_name) CROSS JOIN (SELECT DISTINCT use_types FROM uses) LEFT JOIN r USING (group_name, use_types)
