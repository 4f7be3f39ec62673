-- Average audience per TV channel and target in the 19:00-23:00 band over 2026-03-02..29.
WITH tv AS (SELECT DISTINCT media_id FROM media_catalog WHERE kind = 'tv'),
panel AS (
  SELECT resp_id, date, any_value(weight) AS weight, any_value(sex) AS sex, any_value(age) AS age
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
ses AS (
  SELECT resp_id, media_id, CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e
  FROM media_sessions
  WHERE end_ts IS NOT NULL AND end_ts > start_ts AND media_id IN (SELECT media_id FROM tv)
),
days AS (
  SELECT resp_id, media_id, s, e,
         unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT), CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn
  FROM ses
),
band AS (
  SELECT resp_id, media_id, dn, greatest(s, dn * 86400 + 68400) AS s, least(e, dn * 86400 + 82800) AS e
  FROM days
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
targets AS (SELECT 'All' AS target UNION ALL SELECT 'W25-54'),
v AS (
  SELECT m.media_id, t.target, m.secs * p.weight AS ws
  FROM m JOIN panel p ON p.resp_id = m.resp_id AND p.date = m.date
  JOIN targets t ON t.target = 'All' OR (p.sex = 2 AND p.age BETWEEN 25 AND 54)
),
u AS (
  SELECT t.target, sum(p.weight) AS u_sum
  FROM panel p JOIN targets t ON t.target = 'All' OR (p.sex = 2 AND p.age BETWEEN 25 AND 54)
  GROUP BY t.target
),
agg AS (SELECT media_id, target, sum(ws) AS ws FROM v GROUP BY ALL)
SELECT tv.media_id, t.target,
       coalesce(a.ws, 0) / (28 * 14400.0) / 1000 AS rtg000,
       100 * coalesce(a.ws, 0) / (u.u_sum * 14400.0) AS rtg_pct
FROM tv CROSS JOIN targets t
LEFT JOIN agg a ON a.media_id = tv.media_id AND a.target = t.target
LEFT JOIN u ON u.target = t.target
