-- Ratings by type of day over 2026-03-02 to 03-25, 10:00 to 16:00 and 19:00 to 23:00.
WITH tv AS (SELECT DISTINCT media_id FROM media_catalog WHERE kind = 'tv'),
panel AS (SELECT resp_id, date, any_value(weight) AS weight FROM panel_days GROUP BY resp_id, date),
ses AS (
  SELECT resp_id, media_id, location, CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e
  FROM media_sessions WHERE end_ts IS NOT NULL AND end_ts > start_ts AND media_id IN (SELECT media_id FROM tv)
),
days AS (
  SELECT *, unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT), CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn FROM ses
),
band AS (
  SELECT resp_id, media_id, DATE '1970-01-01' + CAST(dn AS INTEGER) AS date, greatest(s, dn * 86400 + lo * 3600) AS s, least(e, dn * 86400 + hi * 3600) AS e
  FROM days, (VALUES (10, 16), (19, 23)) t(lo, hi)
  WHERE least(e, dn * 86400 + hi * 3600) > greatest(s, dn * 86400 + lo * 3600)
),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY media_id, resp_id, date ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM band
),
calendar AS (
  SELECT CAST(day AS DATE) AS date, CASE WHEN day IN (DATE '2026-03-08', DATE '2026-03-09') THEN 'holiday' WHEN day = DATE '2026-03-24' THEN 'mourning'
         WHEN isodow(day) > 5 THEN 'weekend' ELSE 'working' END AS day_type
  FROM range(DATE '2026-03-02', DATE '2026-03-26', INTERVAL 1 DAY) t(day)
),
secs AS (
  SELECT media_id, resp_id, date, day_type, p.weight, sum(greatest(0, e - greatest(s, coalesce(before, s)))) AS secs
  FROM ordered JOIN panel p USING (resp_id, date) JOIN calendar USING (date) GROUP BY ALL
),
agg AS (SELECT media_id, day_type, sum(weight * secs) AS ws, sum(CASE WHEN secs >= 60 THEN weight END) AS r FROM secs GROUP BY ALL),
kind AS (SELECT day_type, CAST(count(*) AS INTEGER) AS dates FROM calendar GROUP BY ALL),
u AS (SELECT day_type, sum(weight) AS u FROM panel JOIN calendar USING (date) GROUP BY ALL)
SELECT media_id, day_type, dates, coalesce(ws, 0) / (dates * 36000) / 1000 AS rtg000, 100 * coalesce(ws, 0) / (u * 36000) AS rtg_pct,
       coalesce(r, 0) / dates / 1000 AS av_reach000
FROM tv CROSS JOIN kind LEFT JOIN u USING (day_type) LEFT JOIN agg USING (media_id, day_type)
