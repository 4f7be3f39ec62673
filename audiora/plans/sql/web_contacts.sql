-- Weighted contacts, frequency, GRP and daily mean contacts of each web product.
WITH web AS (SELECT DISTINCT media_id FROM media_catalog WHERE kind = 'web'),
panel AS (
  SELECT resp_id, date, any_value(weight) AS weight
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
ses AS (
  SELECT DISTINCT session_id, resp_id, media_id, contacts,
         CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e
  FROM media_sessions WHERE end_ts IS NOT NULL AND end_ts > start_ts AND media_id IN (SELECT media_id FROM web)
),
days AS (
  SELECT session_id, resp_id, media_id, contacts, CAST(floor((s - 18000) / 86400) AS BIGINT) AS start_dn,
         unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT), CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn
  FROM ses
),
counted AS (
  SELECT d.*, DATE '1970-01-01' + CAST(d.dn AS INTEGER) AS date FROM days d
  JOIN panel p ON p.resp_id = d.resp_id AND p.date = DATE '1970-01-01' + CAST(d.dn AS INTEGER)
),
daily AS (
  SELECT resp_id, media_id, date, sum(CASE WHEN dn = start_dn THEN coalesce(contacts, 0) ELSE 0 END) AS c
  FROM counted GROUP BY ALL
),
period AS (SELECT resp_id, media_id, sum(c) AS c FROM daily GROUP BY ALL),
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
per AS (
  SELECT media_id, sum(b.weight * c) AS ots, sum(b.weight) AS reach
  FROM period JOIN base b USING (resp_id) GROUP BY media_id
),
dd AS (
  SELECT media_id, sum(p.weight * c) AS dots FROM daily JOIN panel p USING (resp_id, date) GROUP BY media_id
),
u AS (SELECT sum(weight) AS universe FROM base)
SELECT web.media_id,
       coalesce(per.ots, 0) / 1000 AS ots000,
       coalesce(per.ots, 0) / nullif(per.reach, 0) AS frequency,
       100 * coalesce(per.ots, 0) / u.universe AS grp,
       coalesce(dd.dots, 0) / 28 / 1000 AS ado000
FROM web CROSS JOIN u LEFT JOIN per ON per.media_id = web.media_id LEFT JOIN dd ON dd.media_id = web.media_id
