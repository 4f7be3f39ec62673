-- Brand-months whose mean distinct panelists over the row and the two rows before reaches 20.
WITH newest AS (SELECT month, max(delivered_at) AS d FROM search_activity GROUP BY month),
cur AS (SELECT a.* FROM search_activity a JOIN newest n ON a.month = n.month AND a.delivered_at = n.d),
lab AS (SELECT brand_id, trim(arg_max(brand, dict_version)) AS brand FROM search_brands GROUP BY brand_id),
s AS (
  SELECT cur.month, cur.category3_id, lab.brand, count(DISTINCT cur.subject_id) AS sample
  FROM cur JOIN lab USING (brand_id) GROUP BY ALL
),
g AS (
  SELECT *, avg(sample) OVER w AS mean_sample, count(*) OVER w AS n
  FROM s WINDOW w AS (PARTITION BY category3_id, brand ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT month, category3_id, brand, sample, mean_sample FROM g WHERE n = 3 AND mean_sample >= 20
