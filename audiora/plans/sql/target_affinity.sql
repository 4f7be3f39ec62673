-- Affinity and saturation of W25-54 against All for each TV channel.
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
targets AS (SELECT 'All' AS target UNION ALL SELECT 'W25-54'),
vt AS (SELECT v.*, t.target FROM v JOIN targets t ON t.target = 'All' OR (v.sex = 2 AND v.age BETWEEN 25 AND 54)),
pt AS (SELECT p.*, t.target FROM panel p JOIN targets t ON t.target = 'All' OR (p.sex = 2 AND p.age BETWEEN 25 AND 54)),
u AS (SELECT target, sum(weight) AS u_sum FROM pt GROUP BY target),
ws AS (SELECT media_id, target, sum(weight * secs) AS ws FROM vt GROUP BY ALL),
tot AS (SELECT resp_id, media_id FROM v GROUP BY ALL HAVING sum(secs) >= 60),
base AS (SELECT * FROM pt WHERE date = DATE '2026-03-15'),
bu AS (SELECT target, sum(weight) AS bu FROM base GROUP BY target),
r AS (SELECT tot.media_id, base.target, sum(base.weight) AS reach FROM tot JOIN base USING (resp_id) GROUP BY ALL),
x AS (
  SELECT tv.media_id, t.target, coalesce(ws.ws, 0) / (28 * 14400.0) / 1000 AS rtg000, 100 * coalesce(ws.ws, 0) / (u.u_sum * 14400.0) AS rtg_pct,
         coalesce(r.reach, 0) / 1000 AS reach000, 100 * coalesce(r.reach, 0) / bu.bu AS reach_pct
  FROM tv CROSS JOIN targets t LEFT JOIN ws ON ws.media_id = tv.media_id AND ws.target = t.target
  LEFT JOIN r ON r.media_id = tv.media_id AND r.target = t.target LEFT JOIN u ON u.target = t.target LEFT JOIN bu ON bu.target = t.target
)
SELECT t.media_id, 100 * t.rtg_pct / nullif(b.rtg_pct, 0) AS tg_affin_pct, 100 * t.reach_pct / nullif(b.reach_pct, 0) AS tg_affin_reach_pct,
       100 * t.rtg000 / nullif(b.rtg000, 0) AS tg_sat_pct, 100 * t.reach000 / nullif(b.reach000, 0) AS tg_sat_reach_pct
FROM x t JOIN x b ON b.media_id = t.media_id AND b.target = 'All' WHERE t.target = 'W25-54'
