-- Each web product's share of all web time and of its holding's web time.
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
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM counted
),
secs AS (
  SELECT resp_id, media_id, date, sum(greatest(0, e - greatest(s, coalesce(prev_end, s)))) AS secs FROM ordered GROUP BY ALL
),
wt AS (SELECT media_id, sum(p.weight * secs) AS wt FROM secs JOIN panel p USING (resp_id, date) GROUP BY media_id),
j AS (SELECT c.media_id, c.holding_id, coalesce(wt.wt, 0) AS wt FROM media_catalog c LEFT JOIN wt USING (media_id) WHERE c.kind = 'web')
SELECT media_id, 100 * wt / sum(wt) OVER () AS att, 100 * wt / nullif(sum(wt) OVER (PARTITION BY holding_id), 0) AS atg FROM j
