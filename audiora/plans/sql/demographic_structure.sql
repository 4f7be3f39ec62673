-- Web audience by sex and by age band against the product audience and the group internet audience.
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
rb AS (SELECT reached.*, b.weight, b.sex, b.age FROM reached JOIN base b USING (resp_id)),
lab AS (
  SELECT resp_id, media_id, weight, 'sex' AS breakdown, CAST(sex AS VARCHAR) AS value FROM rb
  UNION ALL
  SELECT resp_id, media_id, weight, 'age',
         CASE WHEN age BETWEEN 4 AND 17 THEN '4-17' WHEN age BETWEEN 18 AND 34 THEN '18-34'
              WHEN age BETWEEN 35 AND 54 THEN '35-54' WHEN age >= 55 THEN '55+' END FROM rb
),
l AS (SELECT * FROM lab WHERE value IS NOT NULL),
per AS (SELECT media_id, breakdown, value, sum(weight) AS w FROM l GROUP BY ALL),
aud AS (SELECT media_id, sum(weight) AS a FROM rb GROUP BY media_id),
inet AS (SELECT breakdown, value, sum(weight) AS i FROM (SELECT DISTINCT resp_id, breakdown, value, weight FROM l) GROUP BY ALL)
SELECT per.media_id, per.breakdown, per.value, per.w / 1000 AS reach000, 100 * per.w / aud.a AS pct_of_audience,
       100 * per.w / inet.i AS pct_of_group_internet
FROM per JOIN aud USING (media_id) JOIN inet USING (breakdown, value)
