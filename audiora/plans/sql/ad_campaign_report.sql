-- Online ad reach, contacts, frequency and 3+ reach per campaign on 2026-03-15 weights.
WITH panel AS (
  SELECT resp_id, date, any_value(weight) AS weight
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
h AS (
  SELECT DISTINCT hit_id, resp_id, campaign_id,
         DATE '1970-01-01' + CAST(floor((epoch(ts) - 18000) / 86400) AS INTEGER) AS d
  FROM ad_hits WHERE resp_id IS NOT NULL
),
c AS (SELECT h.* FROM h JOIN panel p ON p.resp_id = h.resp_id AND p.date = h.d),
per AS (SELECT campaign_id, resp_id, count(*) AS n FROM c GROUP BY ALL),
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
agg AS (
  SELECT campaign_id, sum(coalesce(b.weight, 0)) AS r, sum(coalesce(b.weight, 0) * n) AS o,
         sum(CASE WHEN n >= 3 THEN coalesce(b.weight, 0) ELSE 0 END) AS r3
  FROM per LEFT JOIN base b USING (resp_id) GROUP BY ALL
),
dims AS (SELECT campaign_id, any_value(brand_id) AS brand_id, any_value(agency_id) AS agency_id FROM ad_hits GROUP BY ALL)
SELECT campaign_id, brand_id, agency_id, r / 1000 AS reach000, o / 1000 AS ots000,
       o / nullif(r, 0) AS frequency, r3 / 1000 AS reach3_000
FROM agg JOIN dims USING (campaign_id)
