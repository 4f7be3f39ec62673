-- Daily hits and people of each web product in the raw log.
WITH h AS (
  SELECT DISTINCT hit_id, resp_id, app_code, DATE '1970-01-01' + CAST(floor((epoch(ts) - 18000) / 86400) AS INTEGER) AS date,
         regexp_replace(lower(split_part(regexp_extract(url, '://([^/?#]*)', 1), ':', 1)), '^www\.', '') AS host,
         regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
  FROM web_hits
),
fit AS (
  SELECT h.hit_id, r.rule_id, r.media_id, row_number() OVER (PARTITION BY h.hit_id ORDER BY r.priority, r.rule_id) AS k
  FROM h JOIN media_rules r ON (r.app_code = h.app_code OR r.host = h.host)
  WHERE h.date >= r.date_from AND (r.date_to IS NULL OR h.date <= r.date_to)
    AND (r.path_pattern IS NULL OR regexp_matches(h.path, r.path_pattern))
),
c AS (SELECT h.hit_id, h.date, h.resp_id, fit.media_id, fit.rule_id FROM h LEFT JOIN fit ON fit.hit_id = h.hit_id AND fit.k = 1),
panel AS (SELECT resp_id, date, any_value(weight) AS weight FROM panel_days GROUP BY resp_id, date),
u AS (SELECT date, sum(weight) AS u FROM panel GROUP BY date),
p AS (SELECT c.date, c.media_id, c.resp_id, any_value(weight) AS weight, count(*) AS n FROM c JOIN panel USING (resp_id, date) GROUP BY ALL)
SELECT p.date, media_id, CAST(sum(n) AS BIGINT) AS hits, count(*) AS people, sum(weight * n) / 1000 AS ots000, sum(weight) / 1000 AS reach000,
       100 * sum(weight) / any_value(u.u) AS reach_pct
FROM p JOIN u USING (date) GROUP BY p.date, media_id
