-- Unduplicated reach and rating of network, thematic and national groups of TV channels.
WITH tv AS (SELECT DISTINCT media_id FROM media_catalog WHERE kind = 'tv'),
panel AS (
  SELECT resp_id, date, any_value(weight) AS weight, any_value(sex) AS sex, any_value(age) AS age,
         any_value(income) AS income, any_value(city) AS city, any_value(household_id) AS household_id,
         any_value(household_weight) AS household_weight
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
ses AS (
  SELECT resp_id, media_id, CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e
  FROM media_sessions
  WHERE end_ts IS NOT NULL AND end_ts > start_ts AND media_id IN (SELECT media_id FROM tv)
),
days AS (
  SELECT *, unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT), CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn
  FROM ses
),
band AS (
  SELECT * EXCLUDE (s, e), greatest(s, dn * 86400 + 68400) AS s, least(e, dn * 86400 + 82800) AS e FROM days
),
mem AS (
  SELECT media_id, 'network:' || CAST(network_id AS VARCHAR) AS g FROM media_catalog WHERE kind = 'tv' AND network_id IS NOT NULL
  UNION ALL SELECT media_id, 'thematic' FROM media_catalog WHERE kind = 'tv' AND theme_id IS NOT NULL
  UNION ALL SELECT media_id, 'national' FROM media_catalog WHERE kind = 'tv' AND region_id IS NULL
),
gb AS (SELECT b.resp_id, mem.g, b.dn, b.s, b.e FROM band b JOIN mem USING (media_id) WHERE b.e > b.s),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY resp_id, g, dn ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM gb
),
m AS (
  SELECT resp_id, g, DATE '1970-01-01' + CAST(dn AS INTEGER) AS date, sum(greatest(0, e - greatest(s, coalesce(prev_end, s)))) AS secs
  FROM ordered GROUP BY ALL
),
v AS (SELECT m.*, p.weight FROM m JOIN panel p USING (resp_id, date)),
ws AS (SELECT g, sum(weight * secs) AS ws FROM v GROUP BY g),
tot AS (SELECT resp_id, g FROM v GROUP BY ALL HAVING sum(secs) >= 60),
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
r AS (SELECT g, sum(base.weight) AS reach FROM tot JOIN base USING (resp_id) GROUP BY g)
SELECT gs.g AS group_name, coalesce(r.reach, 0) / 1000 AS reach000, coalesce(ws.ws, 0) / (28 * 14400.0) / 1000 AS rtg000
FROM (SELECT DISTINCT g FROM mem) gs LEFT JOIN r USING (g) LEFT JOIN ws USING (g)
