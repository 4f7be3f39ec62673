-- Each brand label's share of its category's monthly weighted search volume.
WITH newest AS (SELECT month, max(delivered_at) AS d FROM search_activity GROUP BY month),
cur AS (SELECT a.* FROM search_activity a JOIN newest n ON a.month = n.month AND a.delivered_at = n.d),
lab AS (SELECT brand_id, trim(arg_max(brand, dict_version)) AS brand FROM search_brands GROUP BY brand_id),
b AS (
  SELECT cur.month, cur.category3_id, lab.brand, sum(cur.weight) AS w
  FROM cur JOIN lab USING (brand_id) GROUP BY ALL
)
SELECT month, category3_id, brand, w / 1000 AS qcnt000,
       100 * w / sum(w) OVER (PARTITION BY month, category3_id) AS sos_pct
FROM b
