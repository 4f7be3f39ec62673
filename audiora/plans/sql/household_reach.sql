-- Cumulative reach, sample and universe of each TV channel with households as the unit.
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
hb AS (
  SELECT p.household_id, b.media_id, b.dn, b.s, b.e FROM band b
  JOIN panel p ON p.resp_id = b.resp_id AND p.date = DATE '1970-01-01' + CAST(b.dn AS INTEGER) WHERE b.e > b.s
),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY household_id, media_id, dn ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM hb
),
tot AS (
  SELECT household_id, media_id FROM ordered GROUP BY ALL
  HAVING sum(greatest(0, e - greatest(s, coalesce(prev_end, s)))) >= 60
),
base AS (SELECT household_id, max(household_weight) AS hw FROM panel WHERE date = DATE '2026-03-15' GROUP BY household_id),
r AS (SELECT media_id, sum(hw) AS reach FROM tot JOIN base USING (household_id) GROUP BY media_id),
u AS (SELECT sum(hw) AS universe, count(*) AS sample FROM base)
SELECT tv.media_id, coalesce(r.reach, 0) / 1000 AS reach000, 100 * coalesce(r.reach, 0) / u.universe AS reach_pct,
       u.universe / 1000 AS universe000, u.sample AS sample
FROM tv CROSS JOIN u LEFT JOIN r USING (media_id)
