-- Afternoon audience of a network that also watches a network in the evening, pair by pair.
WITH tv AS (SELECT DISTINCT media_id FROM media_catalog WHERE kind = 'tv'),
panel AS (
  SELECT resp_id, date, any_value(weight) AS weight, any_value(sex) AS sex, any_value(age) AS age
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
  SELECT d.* FROM days d JOIN panel p ON p.resp_id = d.resp_id AND p.date = DATE '1970-01-01' + CAST(d.dn AS INTEGER)
),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM present
),
grouped AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run_no
  FROM ordered
),
runs AS (SELECT resp_id, media_id, dn, min(s) AS s, max(e) AS e FROM grouped GROUP BY resp_id, media_id, dn, run_no),
net AS (SELECT media_id, network_id FROM media_catalog WHERE kind = 'tv' AND network_id IS NOT NULL),
np AS (SELECT resp_id, network_id, dn, s, e FROM present JOIN net USING (media_id)),
ot AS (SELECT *, max(e) OVER (PARTITION BY resp_id, network_id, dn ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM np),
gt AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END) OVER (PARTITION BY resp_id, network_id, dn ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g FROM ot),
ru AS (SELECT resp_id, network_id, dn, min(s) - dn * 86400 AS s, max(e) - dn * 86400 AS e FROM gt GROUP BY resp_id, network_id, dn, g),
d AS (
  SELECT resp_id, network_id, dn, sum(greatest(0, least(e, 64800) - greatest(s, 50400))) AS a,
         sum(greatest(0, least(e, 82800) - greatest(s, 68400))) AS b FROM ru GROUP BY ALL
),
t AS (SELECT resp_id, network_id, sum(a) AS a, sum(b) AS b FROM d GROUP BY ALL),
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
cum AS (
  SELECT x.network_id, y.network_id AS other, sum(base.weight) AS w FROM t x JOIN t y USING (resp_id) JOIN base USING (resp_id)
  WHERE x.a >= 60 AND y.b >= 60 GROUP BY ALL
),
mainr AS (SELECT network_id, sum(weight) AS w FROM t JOIN base USING (resp_id) WHERE a >= 60 GROUP BY ALL),
day AS (
  SELECT x.network_id, y.network_id AS other, sum(p.weight) AS w FROM d x JOIN d y USING (resp_id, dn)
  JOIN panel p ON p.resp_id = x.resp_id AND p.date = DATE '1970-01-01' + CAST(x.dn AS INTEGER) WHERE x.a >= 60 AND y.b >= 60 GROUP BY ALL
),
ns AS (SELECT DISTINCT network_id FROM net)
SELECT n1.network_id, n2.network_id AS other_network_id, coalesce(cum.w, 0) / 1000 AS cum_dupl000,
       100 * coalesce(cum.w, 0) / mainr.w AS cum_dupl_pct, coalesce(day.w, 0) / 28 / 1000 AS dupl_av_reach000
FROM ns n1 CROSS JOIN ns n2 LEFT JOIN cum ON cum.network_id = n1.network_id AND cum.other = n2.network_id
LEFT JOIN day ON day.network_id = n1.network_id AND day.other = n2.network_id LEFT JOIN mainr ON mainr.network_id = n1.network_id
