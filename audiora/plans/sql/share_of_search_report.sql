-- Gated monthly share of search for 2025-10..2026-03, gate over the two months before too.
WITH src AS (SELECT * FROM search_activity WHERE month BETWEEN DATE '2025-08-01' AND DATE '2026-03-01'),
newest AS (SELECT month, max(delivered_at) AS d FROM src GROUP BY month),
cur AS (SELECT a.* FROM src a JOIN newest n ON a.month = n.month AND a.delivered_at = n.d),
lab AS (SELECT brand_id, trim(arg_max(brand, dict_version)) AS brand FROM search_brands GROUP BY brand_id),
rows AS (SELECT cur.*, lab.brand FROM cur JOIN lab USING (brand_id)),
b AS (SELECT month, category3_id, brand, sum(weight) AS w, count(DISTINCT subject_id) AS sample FROM rows GROUP BY ALL),
s AS (
  SELECT *, 100 * w / sum(w) OVER (PARTITION BY month, category3_id) AS sos_pct,
         avg(sample) OVER g AS m, count(*) OVER g AS n
  FROM b WINDOW g AS (PARTITION BY category3_id, brand ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT month, category3_id, brand, w / 1000 AS qcnt000, sos_pct, sample FROM s
WHERE n = 3 AND m >= 20 AND month BETWEEN DATE '2025-10-01' AND DATE '2026-03-01'
