-- Share of search of brand ids 70000-70090 pooled into one brand per month and category.
WITH newest AS (SELECT month, max(delivered_at) AS d FROM search_activity GROUP BY month),
cur AS (SELECT a.* FROM search_activity a JOIN newest n ON a.month = n.month AND a.delivered_at = n.d),
lab AS (SELECT brand_id, trim(arg_max(brand, dict_version)) AS brand FROM search_brands GROUP BY brand_id),
rows AS (SELECT cur.*, lab.brand, cur.brand_id BETWEEN 70000 AND 70090 AS pool FROM cur JOIN lab USING (brand_id)),
agg AS (
  SELECT month, category3_id,
         sum(CASE WHEN pool THEN weight END) AS pw, sum(weight) AS aw,
         list_sort(list_distinct(list(brand) FILTER (WHERE pool))) AS labels,
         count(DISTINCT subject_id) FILTER (WHERE pool) AS sample,
         bool_or(pool) AS has_pool
  FROM rows GROUP BY ALL
)
SELECT month, category3_id,
       CASE WHEN len(labels) > 5 THEN 'brand group >5' ELSE array_to_string(labels, ', ') END AS pool_label,
       pw / 1000 AS qcnt000, 100 * pw / aw AS sos_pct, sample
FROM agg WHERE has_pool
