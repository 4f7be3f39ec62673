-- Search volume, structure and share of search by sex, age, income and region.
WITH newest AS (SELECT month, max(delivered_at) AS d FROM search_activity GROUP BY month),
cur AS (SELECT a.* FROM search_activity a JOIN newest n ON a.month = n.month AND a.delivered_at = n.d),
lab AS (SELECT brand_id, trim(arg_max(brand, dict_version)) AS brand FROM search_brands GROUP BY brand_id),
rows AS (SELECT cur.*, lab.brand FROM cur JOIN lab USING (brand_id)),
snew AS (SELECT month, max(delivered_at) AS d FROM search_socdem GROUP BY month),
soc AS (
  SELECT s.subject_id, s.month, any_value(s.age_group) AS age_group, any_value(s.region) AS region, any_value(s.sex) AS sex, any_value(s.income) AS income
  FROM search_socdem s JOIN snew n ON s.month = n.month AND s.delivered_at = n.d GROUP BY ALL
),
j AS (SELECT rows.*, soc.age_group, soc.region, soc.sex, soc.income FROM rows JOIN soc USING (subject_id, month)),
gs AS (SELECT month, category3_id, brand, count(DISTINCT subject_id) AS sample FROM j GROUP BY ALL),
gw AS (
  SELECT *, avg(sample) OVER w AS m, count(*) OVER w AS n
  FROM gs WINDOW w AS (PARTITION BY category3_id, brand ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
pass AS (SELECT month, category3_id, brand FROM gw WHERE n = 3 AND m >= 20),
a AS (
  SELECT month, category3_id, brand, weight, 'sex' AS attribute, CAST(sex AS VARCHAR) AS value FROM j
  UNION ALL SELECT month, category3_id, brand, weight, 'age_group', CAST(age_group AS VARCHAR) FROM j
  UNION ALL SELECT month, category3_id, brand, weight, 'income', CAST(income AS VARCHAR) FROM j
  UNION ALL SELECT month, category3_id, brand, weight, 'region', CAST(region AS VARCHAR) FROM j
),
c AS (SELECT month, category3_id, brand, attribute, value, sum(weight) AS w FROM a WHERE value IS NOT NULL GROUP BY ALL),
s AS (
  SELECT *, 100 * w / sum(w) OVER (PARTITION BY month, category3_id, brand, attribute) AS pct,
         100 * w / sum(w) OVER (PARTITION BY month, category3_id, attribute, value) AS sos_pct FROM c
)
SELECT month, category3_id, brand, attribute, value, w / 1000 AS qcnt000, pct, sos_pct FROM s JOIN pass USING (month, category3_id, brand)
