-- Each load's distinct hits per research date and campaign, numbered and added up in load order.
WITH h AS (
  SELECT DISTINCT hit_id, campaign_id, CAST(ts - INTERVAL 5 HOUR AS DATE) AS date,
         CAST(received_ts - INTERVAL 5 HOUR AS DATE) AS load_date
  FROM ad_hits WHERE hit_id IS NOT NULL AND received_ts IS NOT NULL AND ts IS NOT NULL
),
g AS (SELECT date, campaign_id, load_date, count(*) AS added FROM h GROUP BY ALL)
SELECT date, campaign_id, load_date,
       CAST(row_number() OVER w AS INT) AS version, added, CAST(sum(added) OVER w AS BIGINT) AS hits
FROM g WINDOW w AS (PARTITION BY date, campaign_id ORDER BY load_date)
