-- Current labelled search rows with brand master id and the subject demography of the month.
WITH newest AS (SELECT month, max(delivered_at) AS d FROM search_activity GROUP BY month),
cur AS (SELECT a.* FROM search_activity a JOIN newest n ON a.month = n.month AND a.delivered_at = n.d),
lab AS (SELECT brand_id, trim(arg_max(brand, dict_version)) AS brand, arg_max(master_brand_id, dict_version) AS master_brand_id FROM search_brands GROUP BY brand_id),
snew AS (SELECT month, max(delivered_at) AS d FROM search_socdem GROUP BY month),
soc AS (
  SELECT s.subject_id, s.month, any_value(s.sex) AS sex, any_value(s.age_group) AS age_group, any_value(s.income) AS income, any_value(s.region) AS region
  FROM search_socdem s JOIN snew n ON s.month = n.month AND s.delivered_at = n.d GROUP BY ALL
)
SELECT cur.month, cur.subject_id, cur.category1_id, cur.category2_id, cur.category3_id, cur.brand_id, lab.master_brand_id, lab.brand,
       cur.resource_type, cur.weight, cur.delivered_at, soc.sex, soc.age_group, soc.income, soc.region
FROM cur JOIN lab USING (brand_id) LEFT JOIN soc USING (subject_id, month)
