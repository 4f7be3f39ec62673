-- Rating and share of each TV channel per clock hour 5 to 28 over the period.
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
  SELECT * EXCLUDE (s, e), greatest(s, dn * 86400 + 18000) AS s, least(e, dn * 86400 + 104400) AS e FROM days
),
hours AS (
  SELECT * EXCLUDE (s, e), h, greatest(s, dn * 86400 + h * 3600) AS s, least(e, dn * 86400 + h * 3600 + 3600) AS e
  FROM (SELECT *, unnest(range(5, 29)) AS h FROM band)
),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY resp_id, media_id, dn, h ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM hours WHERE e > s
),
m AS (
  SELECT resp_id, media_id, h, DATE '1970-01-01' + CAST(dn AS INTEGER) AS date,
         sum(greatest(0, e - greatest(s, coalesce(prev_end, s)))) AS secs
  FROM ordered GROUP BY ALL
),
ws AS (SELECT media_id, h, sum(p.weight * secs) AS ws FROM m JOIN panel p USING (resp_id, date) GROUP BY ALL),
ht AS (SELECT h, sum(ws) AS all_ws FROM ws GROUP BY h),
grid AS (SELECT media_id, unnest(range(5, 29)) AS h FROM tv)
SELECT g.media_id, CAST(g.h AS INTEGER) AS hour, coalesce(ws.ws, 0) / (28 * 3600.0) / 1000 AS rtg000,
       100 * coalesce(ws.ws, 0) / ht.all_ws AS share
FROM grid g LEFT JOIN ws ON ws.media_id = g.media_id AND ws.h = g.h LEFT JOIN ht ON ht.h = g.h
