-- Share of weighted online ad contacts, days on air, contacts and reach per advertised brand.
WITH panel AS (
  SELECT resp_id, date, any_value(weight) AS weight
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
h AS (
  SELECT DISTINCT hit_id, resp_id, brand_id, DATE '1970-01-01' + CAST(floor((epoch(ts) - 18000) / 86400) AS INTEGER) AS d
  FROM ad_hits WHERE resp_id IS NOT NULL
),
c AS (SELECT h.* FROM h JOIN panel p ON p.resp_id = h.resp_id AND p.date = h.d),
per AS (SELECT brand_id, resp_id, count(*) AS n FROM c GROUP BY ALL),
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
agg AS (SELECT brand_id, sum(coalesce(b.weight, 0) * n) AS o, sum(coalesce(b.weight, 0)) AS r FROM per LEFT JOIN base b USING (resp_id) GROUP BY ALL),
days AS (
  SELECT brand_id, count(DISTINCT d) AS days FROM (
    SELECT brand_id, DATE '1970-01-01' + CAST(floor((epoch(ts) - 18000) / 86400) AS INTEGER) AS d FROM ad_hits)
  WHERE d BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY brand_id
)
SELECT brand_id, o / 1000 AS ots000, 100 * o / sum(o) OVER () AS sov, coalesce(days.days, 0) AS days, r / 1000 AS reach000
FROM agg LEFT JOIN days USING (brand_id)
