-- Percent of each brand's monthly category queries by resource class.
WITH newest AS (SELECT month, max(delivered_at) AS d FROM search_activity GROUP BY month),
cur AS (SELECT a.* FROM search_activity a JOIN newest n ON a.month = n.month AND a.delivered_at = n.d),
lab AS (SELECT brand_id, trim(arg_max(brand, dict_version)) AS brand FROM search_brands GROUP BY brand_id),
rows AS (SELECT cur.*, lab.brand FROM cur JOIN lab USING (brand_id)),
c AS (
  SELECT month, category3_id, brand, CASE WHEN resource_type = 'search engines' THEN 'search engines' ELSE 'all e-commerce' END AS resource_class,
         sum(weight) AS w FROM rows GROUP BY ALL
)
SELECT month, category3_id, brand, resource_class, 100 * w / sum(w) OVER (PARTITION BY month, category3_id, brand) AS share_pct FROM c
