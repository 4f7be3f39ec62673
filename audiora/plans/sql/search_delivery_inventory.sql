-- Deliveries per kind and month with stamps, current rows and a missing flag.
WITH a AS (SELECT 'activity' AS kind, month, delivered_at FROM search_activity
           UNION ALL SELECT 'socdem', month, delivered_at FROM search_socdem),
per AS (SELECT kind, month, count(DISTINCT delivered_at) AS deliveries, max(delivered_at) AS newest FROM a GROUP BY ALL),
cur AS (SELECT a.kind, a.month, count(*) AS current_rows FROM a JOIN per USING (kind, month) WHERE a.delivered_at = per.newest GROUP BY ALL),
months AS (SELECT DISTINCT month FROM a),
kinds AS (SELECT 'activity' AS kind UNION ALL SELECT 'socdem')
SELECT k.kind, m.month, coalesce(per.deliveries, 0) AS deliveries, per.newest AS newest_delivered_at,
       coalesce(cur.current_rows, 0) AS current_rows, per.deliveries IS NULL AS missing
FROM kinds k CROSS JOIN months m LEFT JOIN per ON per.kind = k.kind AND per.month = m.month
LEFT JOIN cur ON cur.kind = k.kind AND cur.month = m.month
