-- Mean daily reach of each web product and of the internet per clock hour 5 to 28.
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
hp AS (
  SELECT resp_id, media_id, date, h FROM (SELECT *, unnest(range(5, 29)) AS h FROM counted)
  WHERE least(e, dn * 86400 + h * 3600 + 3600) > greatest(s, dn * 86400 + h * 3600)
),
prod AS (SELECT media_id, h, sum(p.weight) AS w FROM (SELECT DISTINCT * FROM hp) x JOIN panel p USING (resp_id, date) GROUP BY ALL),
inet AS (SELECT CAST(NULL AS BIGINT) AS media_id, h, sum(p.weight) AS w FROM (SELECT DISTINCT resp_id, date, h FROM hp) x JOIN panel p USING (resp_id, date) GROUP BY ALL),
st AS (SELECT * FROM prod UNION ALL SELECT * FROM inet),
grid AS (SELECT media_id, unnest(range(5, 29)) AS h FROM (SELECT media_id FROM web UNION ALL SELECT NULL))
SELECT g.media_id, CAST(g.h AS INTEGER) AS hour, coalesce(st.w, 0) / 28 / 1000 AS adr000
FROM grid g LEFT JOIN st ON st.media_id IS NOT DISTINCT FROM g.media_id AND st.h = g.h
