-- Mean weekly and monthly reach of every medium; each slice uses the panel of its middle date.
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
  SELECT resp_id, media_id, dn, greatest(s, dn * 86400 + 18000) AS s, least(e, dn * 86400 + 104400) AS e
  FROM (SELECT *, unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT),
                               CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn FROM ses)
),
present AS (
  SELECT d.* FROM days d JOIN panel p ON p.resp_id = d.resp_id AND p.date = DATE '1970-01-01' + CAST(d.dn AS INTEGER)
),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM present
),
grouped AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run_no
  FROM ordered
),
runs AS (SELECT resp_id, media_id, dn, min(s) AS s, max(e) AS e FROM grouped GROUP BY resp_id, media_id, dn, run_no),
slices AS (
  SELECT 'week' AS grain, DATE '2026-03-02' + 7 * CAST(i AS INTEGER) AS a, DATE '2026-03-08' + 7 * CAST(i AS INTEGER) AS b, DATE '2026-03-05' + 7 * CAST(i AS INTEGER) AS mid
  FROM range(4) r(i)
  UNION ALL SELECT 'month', DATE '2026-03-02', DATE '2026-03-29', DATE '2026-03-15'
),
tvd AS (
  SELECT resp_id, media_id, DATE '1970-01-01' + CAST(dn AS INTEGER) AS date,
         sum(greatest(0, least(e, dn * 86400 + 82800) - greatest(s, dn * 86400 + 68400))) AS n FROM runs GROUP BY ALL
),
ws AS (
  SELECT DISTINCT session_id, resp_id, media_id, contacts, CAST(floor((epoch(start_ts) - 18000) / 86400) AS BIGINT) AS d0,
         CAST(floor((epoch(end_ts) - 1 - 18000) / 86400) AS BIGINT) AS d1
  FROM media_sessions WHERE end_ts > start_ts AND media_id IN (SELECT media_id FROM media_catalog WHERE kind = 'web')
),
wd AS (SELECT *, unnest(range(d0, d1 + 1)) AS dn FROM ws),
wp AS (
  SELECT wd.resp_id, wd.media_id, p.date, CASE WHEN dn = d0 THEN coalesce(contacts, 0) ELSE 0 END AS c
  FROM wd JOIN panel p ON p.resp_id = wd.resp_id AND p.date = DATE '1970-01-01' + CAST(dn AS INTEGER)
),
reached AS (
  SELECT grain, mid, resp_id, media_id, 0 AS c FROM tvd JOIN slices ON date BETWEEN a AND b GROUP BY ALL HAVING sum(n) >= 60
  UNION ALL SELECT grain, mid, resp_id, media_id, sum(c) FROM wp JOIN slices ON date BETWEEN a AND b GROUP BY grain, mid, resp_id, media_id
),
s AS (
  SELECT grain, media_id, sum(p.weight) AS r, sum(p.weight * c) AS o FROM reached JOIN panel p ON p.resp_id = reached.resp_id AND p.date = mid GROUP BY ALL
),
u AS (SELECT grain, sum(weight) AS u, count(DISTINCT mid) AS k FROM slices JOIN panel ON date = mid GROUP BY grain)
SELECT m.media_id, u.grain, coalesce(r, 0) / k / 1000 AS av_reach000, 100 * coalesce(r, 0) / u AS av_reach_pct,
       CASE WHEN kind = 'web' THEN coalesce(o, 0) / k / 1000 END AS av_ots000, CASE WHEN kind = 'web' THEN o / nullif(r, 0) END AS av_frequency
FROM media_catalog m CROSS JOIN u LEFT JOIN s ON s.media_id = m.media_id AND s.grain = u.grain
