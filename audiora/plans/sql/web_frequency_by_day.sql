-- Mean daily contacts, mean daily reach and their ratio for each web product.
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
s AS (SELECT media_id, sum(p.weight * c) AS o, sum(p.weight) AS r FROM daily JOIN panel p USING (resp_id, date) GROUP BY media_id)
SELECT web.media_id, coalesce(o, 0) / 28 / 1000 AS ado000, coalesce(r, 0) / 28 / 1000 AS adr000, o / nullif(r, 0) AS adf
FROM web LEFT JOIN s USING (media_id)
