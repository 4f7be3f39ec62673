-- Mean daily and weekly audience overlap, pairing each person's sites, and ad networks, directly.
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
used AS (
  SELECT DISTINCT 'site' AS kind, resp_id, date, CAST(media_id AS VARCHAR) AS object FROM counted
  UNION ALL
  SELECT DISTINCT 'ad_network', h.resp_id, p.date, partner FROM ad_hits h
  JOIN panel p ON p.resp_id = h.resp_id AND p.date = CAST(h.ts - INTERVAL 5 HOUR AS DATE)
),
day_pairs AS (
  SELECT a.kind, a.object, b.object AS other_object, sum(p.weight) / 28 / 1000 AS d
  FROM used a JOIN used b USING (kind, resp_id, date) JOIN panel p USING (resp_id, date) GROUP BY ALL
),
wk AS (SELECT DISTINCT kind, resp_id, date_trunc('week', date) AS wk, object FROM used),
thu AS (SELECT resp_id, weight, date_trunc('week', date) AS wk FROM panel WHERE isodow(date) = 4),
week_pairs AS (
  SELECT a.kind, a.object, b.object AS other_object, coalesce(sum(thu.weight), 0) / 4 / 1000 AS w
  FROM wk a JOIN wk b USING (kind, resp_id, wk) LEFT JOIN thu USING (resp_id, wk) GROUP BY ALL
),
pairs AS (SELECT kind, object, other_object, coalesce(d, 0) AS d, w FROM week_pairs LEFT JOIN day_pairs USING (kind, object, other_object))
SELECT p.kind, p.object, p.other_object, p.d AS adr_dupl000, p.w AS awr_dupl000,
       CASE WHEN o.d > 0 THEN 100 * p.d / o.d END AS adr_dupl_pct, CASE WHEN o.w > 0 THEN 100 * p.w / o.w END AS awr_dupl_pct
FROM pairs p JOIN pairs o ON o.kind = p.kind AND o.object = p.object AND o.other_object = p.object
