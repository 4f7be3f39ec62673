-- Ratings and reach of regional TV channels among residents of their measured cities.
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
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM band WHERE e > s
),
m AS (
  SELECT resp_id, media_id, DATE '1970-01-01' + CAST(dn AS INTEGER) AS date,
         sum(greatest(0, e - greatest(s, coalesce(prev_end, s)))) AS secs
  FROM ordered GROUP BY ALL
),
v AS (SELECT m.*, p.weight, p.sex, p.age, p.income, p.city FROM m JOIN panel p USING (resp_id, date)),
reg AS (SELECT media_id, region_id, unnest(cities) AS city FROM media_catalog WHERE kind = 'tv' AND region_id IS NOT NULL),
rch AS (SELECT DISTINCT media_id, region_id FROM media_catalog WHERE kind = 'tv' AND region_id IS NOT NULL),
vr AS (SELECT v.* FROM v JOIN (SELECT DISTINCT media_id, city FROM reg) r USING (media_id, city)),
ws AS (SELECT media_id, sum(weight * secs) AS ws FROM vr GROUP BY media_id),
uni AS (SELECT r.media_id, sum(p.weight) AS u FROM panel p JOIN (SELECT DISTINCT media_id, city FROM reg) r USING (city) GROUP BY r.media_id),
tot AS (SELECT resp_id, media_id FROM vr GROUP BY ALL HAVING sum(secs) >= 60),
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
rr AS (
  SELECT tot.media_id, sum(b.weight) AS reach FROM tot JOIN base b USING (resp_id)
  JOIN (SELECT DISTINCT media_id, city FROM reg) r ON r.media_id = tot.media_id AND r.city = b.city GROUP BY ALL
)
SELECT c.media_id, c.region_id, coalesce(ws.ws, 0) / (28 * 14400.0) / 1000 AS rtg000,
       100 * coalesce(ws.ws, 0) / (uni.u * 14400.0) AS rtg_pct, coalesce(rr.reach, 0) / 1000 AS reach000
FROM rch c LEFT JOIN ws USING (media_id) LEFT JOIN uni USING (media_id) LEFT JOIN rr USING (media_id)
