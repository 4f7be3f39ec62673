-- Brands of the newest dictionary version without current activity in 2025-10..2026-03.
WITH newest AS (SELECT month, max(delivered_at) AS d FROM search_activity GROUP BY month),
cur AS (SELECT a.* FROM search_activity a JOIN newest n ON a.month = n.month AND a.delivered_at = n.d
        WHERE a.month BETWEEN DATE '2025-10-01' AND DATE '2026-03-01'),
latest AS (SELECT brand_id, any_value(trim(brand)) AS brand FROM search_brands WHERE dict_version = (SELECT max(dict_version) FROM search_brands) GROUP BY brand_id)
SELECT brand_id, brand FROM latest WHERE brand_id NOT IN (SELECT brand_id FROM cur)
