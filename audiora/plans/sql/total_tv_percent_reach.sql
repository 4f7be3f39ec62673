-- Daily reach of all TV by the percent of 19:00 to 23:00 viewed.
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
c AS (SELECT resp_id, dn, greatest(s, dn * 86400 + 68400) AS s, least(e, dn * 86400 + 82800) AS e FROM present),
ot AS (SELECT *, max(e) OVER (PARTITION BY resp_id, dn ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM c WHERE e > s),
gt AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END) OVER (PARTITION BY resp_id, dn ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g FROM ot),
len AS (SELECT resp_id, dn, max(e) - min(s) AS n FROM gt GROUP BY resp_id, dn, g),
pp AS (
  SELECT resp_id, dn, 'total' AS mode, sum(n) * 100 // 14400 AS q FROM len GROUP BY resp_id, dn
  UNION ALL SELECT resp_id, dn, 'unbroken', max(n) * 100 // 14400 FROM len GROUP BY resp_id, dn
),
bands AS (SELECT * FROM (VALUES ('1-24', 1, 24), ('25-49', 25, 49), ('50-74', 50, 74), ('75-100', 75, 100)) b(band, lo, hi)),
r AS (
  SELECT p.date, pp.mode, bands.band, sum(p.weight) AS w FROM pp JOIN bands ON q BETWEEN lo AND hi
  JOIN panel p ON p.resp_id = pp.resp_id AND p.date = DATE '1970-01-01' + CAST(pp.dn AS INTEGER) GROUP BY ALL
),
u AS (SELECT date, sum(weight) AS u FROM panel GROUP BY date)
SELECT u.date, mode, band, coalesce(w, 0) / 1000 AS reach000, 100 * coalesce(w, 0) / u AS reach_pct
FROM u CROSS JOIN (VALUES ('total'), ('unbroken')) m(mode) CROSS JOIN bands LEFT JOIN r USING (date, mode, band)
