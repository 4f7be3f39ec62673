-- Weekly distinct hits by campaign, ad, partner, tag and geography, ids as text.
SELECT CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week, CAST(campaign_id AS VARCHAR) AS campaign_id, CAST(ad_id AS VARCHAR) AS ad_id,
       partner, tag, country, province, city, device, count(DISTINCT hit_id) AS hits
FROM ad_hits GROUP BY ALL
