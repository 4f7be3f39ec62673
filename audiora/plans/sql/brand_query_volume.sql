-- Monthly weighted search volume per category and brand label in thousands.
WITH newest AS (SELECT month, max(delivered_at) AS d FROM search_activity GROUP BY month),
cur AS (SELECT a.* FROM search_activity a JOIN newest n ON a.month = n.month AND a.delivered_at = n.d),
lab AS (SELECT brand_id, trim(arg_max(brand, dict_version)) AS brand FROM search_brands GROUP BY brand_id),
rows AS (SELECT cur.*, lab.brand FROM cur JOIN lab USING (brand_id))
SELECT month, category3_id, brand, sum(weight) / 1000 AS qcnt000 FROM rows GROUP BY ALL
