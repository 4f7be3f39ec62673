-- Reach of each web product and of the whole internet over the period, on 2026-03-15 weights.
WITH web AS (SELECT DISTINCT media_id FROM media_catalog WHERE kind = 'web'),
panel AS (
  SELECT resp_id, date, any_value(weight) AS weight, any_value(sex) AS sex, any_value(age) AS age
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
ses AS (
  SELECT resp_id, media_id, CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e
  FROM media_sessions WHERE end_ts IS NOT NULL AND end_ts > start_ts AND media_id IN (SELECT media_id FROM web)
),
days AS (
  SELECT resp_id, media_id, unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT),
                                         CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn
  FROM ses
),
reached AS (
  SELECT DISTINCT d.resp_id, d.media_id FROM days d
  JOIN panel p ON p.resp_id = d.resp_id AND p.date = DATE '1970-01-01' + CAST(d.dn AS INTEGER)
),
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
targets AS (SELECT 'All' AS target UNION ALL SELECT 'W25-54'),
bt AS (
  SELECT b.*, t.target FROM base b JOIN targets t ON t.target = 'All' OR (b.sex = 2 AND b.age BETWEEN 25 AND 54)
),
per AS (
  SELECT r.media_id, bt.target, sum(bt.weight) AS reach, count(*) AS unw
  FROM reached r JOIN bt ON bt.resp_id = r.resp_id GROUP BY ALL
),
inet AS (
  SELECT CAST(NULL AS BIGINT) AS media_id, bt.target, sum(bt.weight) AS reach, count(*) AS unw
  FROM (SELECT DISTINCT resp_id FROM reached) r JOIN bt ON bt.resp_id = r.resp_id GROUP BY ALL
),
u AS (SELECT target, sum(weight) AS universe, count(*) AS sample FROM bt GROUP BY target),
grid AS (
  SELECT web.media_id, t.target FROM web CROSS JOIN targets t
  UNION ALL SELECT CAST(NULL AS BIGINT), target FROM targets
),
stats AS (SELECT * FROM per UNION ALL SELECT * FROM inet)
SELECT g.media_id, g.target,
       coalesce(s.reach, 0) / 1000 AS reach000,
       100 * coalesce(s.reach, 0) / u.universe AS reach_pct,
       u.universe / 1000 AS universe000,
       coalesce(s.unw, 0) AS unw_reach,
       u.sample AS sample
FROM grid g LEFT JOIN stats s ON s.media_id IS NOT DISTINCT FROM g.media_id AND s.target = g.target
LEFT JOIN u ON u.target = g.target
