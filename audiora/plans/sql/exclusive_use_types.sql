-- People who used a web product with one use type only, and their contacts.
WITH web AS (SELECT DISTINCT media_id FROM media_catalog WHERE kind = 'web'),
panel AS (
  SELECT resp_id, date, any_value(weight) AS weight, any_value(sex) AS sex, any_value(age) AS age
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
ses AS (
  SELECT DISTINCT session_id, resp_id, media_id, use_type, contacts, CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e
  FROM media_sessions WHERE end_ts IS NOT NULL AND end_ts > start_ts AND media_id IN (SELECT media_id FROM web)
),
pieces AS (
  SELECT session_id, resp_id, media_id, use_type, contacts, start_dn, dn,
         greatest(s, dn * 86400 + 18000) AS s, least(e, dn * 86400 + 104400) AS e
  FROM (SELECT *, CAST(floor((s - 18000) / 86400) AS BIGINT) AS start_dn,
               unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT), CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn
        FROM ses)
),
counted AS (
  SELECT pc.*, DATE '1970-01-01' + CAST(pc.dn AS INTEGER) AS date FROM pieces pc
  JOIN panel p ON p.resp_id = pc.resp_id AND p.date = DATE '1970-01-01' + CAST(pc.dn AS INTEGER)
),
per AS (
  SELECT resp_id, media_id, use_type, sum(CASE WHEN dn = start_dn THEN coalesce(contacts, 0) ELSE 0 END) AS contacts
  FROM counted GROUP BY ALL
),
sole AS (SELECT * FROM per QUALIFY count(*) OVER (PARTITION BY resp_id, media_id) = 1),
r AS (
  SELECT media_id, use_type, sum(p.weight) AS people, sum(p.weight * contacts) AS ots
  FROM sole JOIN panel p ON p.resp_id = sole.resp_id AND p.date = DATE '2026-03-15' GROUP BY ALL
)
SELECT web.media_id, u.use_type, coalesce(r.people, 0) / 1000 AS exclusive_reach000, coalesce(r.ots, 0) / 1000 AS exclusive_ots000
FROM web CROSS JOIN (SELECT CAST(unnest(range(1, 5)) AS INTEGER) AS use_type) u
LEFT JOIN r ON r.media_id = web.media_id AND r.use_type = u.use_type
