-- Each raw hit with the media product of the first rule that fits it on its date.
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
c AS (SELECT h.hit_id, h.date, h.resp_id, fit.media_id, fit.rule_id FROM h LEFT JOIN fit ON fit.hit_id = h.hit_id AND fit.k = 1)
SELECT hit_id, date, media_id, rule_id FROM c
