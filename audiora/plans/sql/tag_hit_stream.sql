-- Distinct hits per calendar date and campaign logged within 48 hours, and those dropped as late.
WITH h AS (SELECT DISTINCT hit_id, ts, received_ts, campaign_id FROM ad_hits),
f AS (SELECT CAST(ts AS DATE) AS date, campaign_id, received_ts <= ts + INTERVAL 48 HOUR AS ok FROM h)
SELECT date, campaign_id, count(*) FILTER (WHERE ok) AS hits, count(*) FILTER (WHERE NOT ok) AS late_dropped
FROM f GROUP BY ALL HAVING count(*) FILTER (WHERE ok) > 0
