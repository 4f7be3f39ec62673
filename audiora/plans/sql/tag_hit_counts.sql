-- Distinct ad-tag hits by calendar date, ad, partner, city and device.
SELECT CAST(ts AS DATE) AS date, ad_id, any_value(campaign_id) AS campaign_id, partner, city, device,
       count(DISTINCT hit_id) AS hits
FROM ad_hits GROUP BY CAST(ts AS DATE), ad_id, partner, city, device
