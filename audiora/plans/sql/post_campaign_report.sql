-- Online ad reach and contacts at every level from agency to single ad.
WITH panel AS (
  SELECT resp_id, date, any_value(weight) AS weight
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
h AS (
  SELECT DISTINCT hit_id, resp_id, campaign_id, ad_id, brand_id, agency_id,
         DATE '1970-01-01' + CAST(floor((epoch(ts) - 18000) / 86400) AS INTEGER) AS d
  FROM ad_hits WHERE resp_id IS NOT NULL
),
c AS (SELECT h.* FROM h JOIN panel p ON p.resp_id = h.resp_id AND p.date = h.d),
lv AS (
  SELECT 'agency' AS level, agency_id AS node_id, resp_id FROM c UNION ALL SELECT 'brand', brand_id, resp_id FROM c
  UNION ALL SELECT 'campaign', campaign_id, resp_id FROM c UNION ALL SELECT 'ad', ad_id, resp_id FROM c
),
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
per AS (SELECT level, node_id, resp_id, count(*) AS n FROM lv WHERE node_id IS NOT NULL GROUP BY ALL)
SELECT level, node_id, count(*) AS unw_reach, sum(weight) / 1000 AS reach000, 100 * sum(weight) / (SELECT sum(weight) FROM base) AS reach_pct,
       sum(weight * n) / 1000 AS ots000, coalesce(sum(weight) FILTER (n <= 2), 0) / 1000 AS reach_1_2,
       coalesce(sum(weight) FILTER (n IN (3, 4)), 0) / 1000 AS reach_3_4, coalesce(sum(weight) FILTER (n >= 5), 0) / 1000 AS reach_5
FROM per JOIN base USING (resp_id) GROUP BY level, node_id
