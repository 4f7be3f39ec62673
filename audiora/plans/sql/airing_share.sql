-- Share of each airing in all TV viewing while it aired (one union of all channels per person).
WITH tv AS (SELECT DISTINCT media_id FROM media_catalog WHERE kind = 'tv'),
panel AS (
  SELECT resp_id, date, any_value(weight) AS weight
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
ses AS (
  SELECT resp_id, media_id, CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e
  FROM media_sessions
  WHERE end_ts IS NOT NULL AND end_ts > start_ts AND media_id IN (SELECT media_id FROM tv)
),
days AS (
  SELECT resp_id, media_id, dn, greatest(s, dn * 86400 + 18000) AS s, least(e, dn * 86400 + 104400) AS e
  FROM (SELECT *, unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT),
                               CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn FROM ses)
),
present AS (
  SELECT d.*, p.weight FROM days d JOIN panel p ON p.resp_id = d.resp_id AND p.date = DATE '1970-01-01' + CAST(d.dn AS INTEGER)
),
ord_c AS (
  SELECT *, max(e) OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
  FROM present
),
grp_c AS (
  SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END) OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g
  FROM ord_c
),
runs_c AS (SELECT resp_id, media_id, dn, any_value(weight) AS weight, min(s) AS s, max(e) AS e FROM grp_c GROUP BY resp_id, media_id, dn, g),
ord_t AS (
  SELECT *, max(e) OVER (PARTITION BY resp_id, dn ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
  FROM present
),
grp_t AS (
  SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END) OVER (PARTITION BY resp_id, dn ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g
  FROM ord_t
),
runs_t AS (SELECT resp_id, dn, any_value(weight) AS weight, min(s) AS s, max(e) AS e FROM grp_t GROUP BY resp_id, dn, g),
air AS (
  SELECT airing_id, media_id, CAST(epoch(start_ts) AS BIGINT) AS a0, CAST(epoch(end_ts) AS BIGINT) AS a1,
         CAST(floor((epoch(start_ts) - 18000) / 86400) AS BIGINT) AS adn
  FROM airings
),
air_p AS (SELECT * FROM air WHERE DATE '1970-01-01' + CAST(adn AS INTEGER) BETWEEN DATE '2026-03-02' AND DATE '2026-03-29'),
own AS (
  SELECT a.airing_id, sum(r.weight * (least(r.e, a.a1) - greatest(r.s, a.a0))) AS wo
  FROM runs_c r JOIN air_p a ON a.media_id = r.media_id AND r.dn = a.adn AND r.s < a.a1 AND r.e > a.a0
  GROUP BY ALL
),
tot AS (
  SELECT a.airing_id, sum(r.weight * (least(r.e, a.a1) - greatest(r.s, a.a0))) AS total
  FROM runs_t r JOIN air_p a ON r.dn = a.adn AND r.s < a.a1 AND r.e > a.a0
  GROUP BY ALL
),
uni AS (SELECT date, sum(weight) AS u FROM panel GROUP BY date)
SELECT a.airing_id,
       100 * coalesce(own.wo, 0) / nullif(tot.total, 0) AS share,
       coalesce(tot.total, 0) / (a.a1 - a.a0) / 1000 AS ttv_rtg000,
       100 * (coalesce(tot.total, 0) / (a.a1 - a.a0) / 1000) / (uni.u / 1000) AS ttv_rtg_pct
FROM air_p a LEFT JOIN own USING (airing_id) LEFT JOIN tot USING (airing_id)
LEFT JOIN uni ON uni.date = DATE '1970-01-01' + CAST(a.adn AS INTEGER)
