-- Mean daily reach and mean weekly reach (Thursday weights) of each web product.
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
dd AS (SELECT DISTINCT resp_id, media_id, date FROM counted),
daily AS (SELECT media_id, sum(p.weight) AS ds FROM dd JOIN panel p USING (resp_id, date) GROUP BY media_id),
wk AS (SELECT DISTINCT resp_id, media_id, date_trunc('week', date) AS wk FROM dd),
thu AS (SELECT resp_id, weight, date_trunc('week', date) AS wk FROM panel WHERE isodow(date) = 4),
weekly AS (SELECT media_id, sum(thu.weight) AS ws FROM wk JOIN thu USING (resp_id, wk) GROUP BY media_id),
u AS (SELECT sum(weight) AS u FROM panel)
SELECT web.media_id, coalesce(d.ds, 0) / 28 / 1000 AS adr000, 100 * coalesce(d.ds, 0) / u.u AS adr_pct,
       coalesce(k.ws, 0) / 4 / 1000 AS awr000
FROM web CROSS JOIN u LEFT JOIN daily d USING (media_id) LEFT JOIN weekly k USING (media_id)
