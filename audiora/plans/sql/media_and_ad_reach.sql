-- Joint and exclusive audiences of holding 8000 web products and agency 90 online ads.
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
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
reached AS (SELECT DISTINCT resp_id, media_id FROM counted),
daily AS (SELECT resp_id, media_id, date, sum(CASE WHEN dn = start_dn THEN coalesce(contacts, 0) ELSE 0 END) AS c FROM counted GROUP BY ALL),
period AS (SELECT resp_id, media_id, sum(c) AS c, count(*) AS days FROM daily GROUP BY ALL),
media AS (SELECT resp_id, sum(c) AS mc FROM period WHERE media_id IN (SELECT media_id FROM media_catalog WHERE kind = 'web' AND holding_id = 8000) GROUP BY resp_id),
h AS (
  SELECT DISTINCT hit_id, resp_id, DATE '1970-01-01' + CAST(floor((epoch(ts) - 18000) / 86400) AS INTEGER) AS d
  FROM ad_hits WHERE resp_id IS NOT NULL AND agency_id = 90
),
ad AS (SELECT h.resp_id, count(*) AS ac FROM h JOIN panel p ON p.resp_id = h.resp_id AND p.date = h.d GROUP BY h.resp_id),
joined AS (SELECT coalesce(m.resp_id, a.resp_id) AS resp_id, m.mc, a.ac FROM media m FULL JOIN ad a USING (resp_id)),
j AS (SELECT joined.*, b.weight FROM joined JOIN base b USING (resp_id))
SELECT coalesce(sum(CASE WHEN mc IS NOT NULL THEN weight ELSE 0 END), 0) / 1000 AS media_reach000,
       coalesce(sum(CASE WHEN ac IS NOT NULL THEN weight ELSE 0 END), 0) / 1000 AS ad_reach000,
       coalesce(sum(weight), 0) / 1000 AS joint_reach000,
       coalesce(sum(CASE WHEN mc IS NOT NULL AND ac IS NULL THEN weight ELSE 0 END), 0) / 1000 AS media_exclusive_reach000,
       coalesce(sum(CASE WHEN ac IS NOT NULL AND mc IS NULL THEN weight ELSE 0 END), 0) / 1000 AS ad_exclusive_reach000,
       coalesce(sum(weight * (coalesce(mc, 0) + coalesce(ac, 0))), 0) / 1000 AS joint_ots000
FROM j
