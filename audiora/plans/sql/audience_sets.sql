-- Reach of site groups and holdings in several periods, from the sessions themselves.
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
site AS (
  SELECT 'portals' AS group_name, media_id FROM media_catalog WHERE kind = 'web' AND name LIKE '%.portal'
  UNION ALL SELECT 'portals_sites', media_id FROM media_catalog WHERE kind = 'web' AND (name LIKE '%.portal' OR name LIKE '%.site')
  UNION ALL SELECT 'holding:' || holding_id, media_id FROM media_catalog WHERE kind = 'web'
),
day AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2026-03-02', DATE '2026-03-30', INTERVAL 1 DAY) t(d)),
dates AS (
  SELECT 'period' AS dates, date FROM day UNION ALL SELECT 'weekends', date FROM day WHERE isodow(date) > 5
  UNION ALL SELECT strftime(date_trunc('week', date), '%Y-%m-%d'), date FROM day
),
reached AS (SELECT DISTINCT group_name, dates, resp_id FROM counted JOIN site USING (media_id) JOIN dates USING (date)),
agg AS (SELECT group_name, dates, count(*) AS people, sum(weight) AS r FROM reached JOIN base USING (resp_id) GROUP BY ALL)
SELECT g.group_name, p.dates, coalesce(people, 0) AS people, coalesce(r, 0) / 1000 AS reach000
FROM (SELECT DISTINCT group_name FROM site) g CROSS JOIN (SELECT DISTINCT dates FROM dates) p LEFT JOIN agg USING (group_name, dates)
