-- Mean daily reach among people with a session of a given length on the day, per web product.
WITH web AS (SELECT DISTINCT media_id FROM media_catalog WHERE kind = 'web'),
panel AS (
  SELECT resp_id, date, any_value(weight) AS weight, any_value(sex) AS sex, any_value(age) AS age
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
ses AS (
  SELECT DISTINCT session_id, resp_id, media_id, contacts, CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e
  FROM media_sessions WHERE end_ts IS NOT NULL AND end_ts > start_ts AND media_id IN (SELECT media_id FROM web)
),
pieces AS (
  SELECT session_id, resp_id, media_id, contacts, start_dn, dn,
         greatest(s, dn * 86400 + 18000) AS s, least(e, dn * 86400 + 104400) AS e
  FROM (SELECT *, CAST(floor((s - 18000) / 86400) AS BIGINT) AS start_dn,
               unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT), CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn
        FROM ses)
),
counted AS (
  SELECT pc.*, DATE '1970-01-01' + CAST(pc.dn AS INTEGER) AS date FROM pieces pc
  JOIN panel p ON p.resp_id = pc.resp_id AND p.date = DATE '1970-01-01' + CAST(pc.dn AS INTEGER)
),
len AS (SELECT DISTINCT c.resp_id, c.media_id, c.date, (s.e - s.s) / 60.0 AS mins FROM counted c JOIN ses s USING (session_id, resp_id, media_id)),
bands AS (SELECT '0-0.5' AS band, 0.0 AS lo, 0.5 AS hi UNION ALL SELECT '0.5-1', 0.5, 1.0 UNION ALL SELECT '1-5', 1.0, 5.0 UNION ALL SELECT '5+', 5.0, NULL),
q AS (SELECT DISTINCT resp_id, media_id, date, band FROM len JOIN bands ON mins >= lo AND (hi IS NULL OR mins < hi)),
daily AS (SELECT media_id, band, date, sum(p.weight) AS w FROM q JOIN panel p USING (resp_id, date) GROUP BY ALL),
r AS (SELECT media_id, band, sum(w) / 28 AS w FROM daily GROUP BY ALL)
SELECT web.media_id, bands.band, coalesce(r.w, 0) / 1000 AS qualified_adr000
FROM web CROSS JOIN bands LEFT JOIN r ON r.media_id = web.media_id AND r.band = bands.band
