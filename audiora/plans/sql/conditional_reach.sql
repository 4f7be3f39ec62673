-- Reach by minutes viewed in the band, total over the period or longest unbroken run.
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
  SELECT *, max(e) OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM band b WHERE e > s AND EXISTS (SELECT 1 FROM panel p WHERE p.resp_id = b.resp_id AND p.date = DATE '1970-01-01' + CAST(b.dn AS INTEGER))
),
grouped AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run_no
  FROM ordered
),
runs AS (SELECT resp_id, media_id, max(e) - min(s) AS len FROM grouped GROUP BY resp_id, media_id, dn, run_no),
pp AS (SELECT resp_id, media_id, floor(sum(len) / 60) AS total, floor(max(len) / 60) AS unbroken FROM runs GROUP BY ALL),
modes AS (SELECT resp_id, media_id, 'total' AS mode, total AS mins FROM pp UNION ALL SELECT resp_id, media_id, 'unbroken', unbroken FROM pp),
bands AS (SELECT '1-4' AS band, 1 AS lo, 4 AS hi UNION ALL SELECT '5-14', 5, 14 UNION ALL SELECT '15+', 15, NULL),
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
r AS (
  SELECT m.media_id, m.mode, bands.band, sum(base.weight) AS reach FROM modes m
  JOIN bands ON m.mins >= bands.lo AND (bands.hi IS NULL OR m.mins <= bands.hi)
  JOIN base USING (resp_id) GROUP BY ALL
),
mm AS (SELECT 'total' AS mode UNION ALL SELECT 'unbroken')
SELECT tv.media_id, mm.mode, bands.band, coalesce(r.reach, 0) / 1000 AS reach000
FROM tv CROSS JOIN mm CROSS JOIN bands
LEFT JOIN r ON r.media_id = tv.media_id AND r.mode = mm.mode AND r.band = bands.band
