-- Standard sales points of each channel's spots, measured over their breaks by place of viewing.
WITH panel AS (
  SELECT resp_id, date, any_value(weight) AS weight, any_value(sex) AS sex, any_value(age) AS age FROM panel_days GROUP BY resp_id, date
),
air AS (
  SELECT *, CAST(epoch(start_ts) AS BIGINT) AS a0, CAST(epoch(end_ts) AS BIGINT) AS a1,
         DATE '1970-01-01' + CAST(floor((epoch(start_ts) - 18000) / 86400) AS INTEGER) AS date
  FROM airings
),
spot AS (SELECT * FROM air WHERE issue_type = 'AD' AND date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29'),
brk AS (SELECT * FROM air WHERE airing_id IN (SELECT break_id FROM spot) AND date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29'),
place AS (SELECT * FROM (VALUES ('home', [1]), ('out_of_home', [2]), ('any', NULL)) t(place, codes)),
part AS (
  SELECT b.airing_id, p.place, s.resp_id, greatest(epoch(s.start_ts), b.a0) AS s, least(epoch(s.end_ts), b.a1) AS e
  FROM brk b JOIN media_sessions s ON s.media_id = b.media_id AND epoch(s.start_ts) < b.a1 AND epoch(s.end_ts) > b.a0 AND s.end_ts > s.start_ts
  JOIN place p ON p.codes IS NULL OR list_contains(p.codes, s.location)
),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY airing_id, place, resp_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM part
),
buy AS (SELECT media_id, coalesce(buy_sex, -1) AS sex, coalesce(buy_age_min, 0) AS low, coalesce(buy_age_max, 999) AS high FROM media_catalog),
seen AS (
  SELECT o.airing_id, o.place, sum(p.weight * greatest(0, e - greatest(s, coalesce(before, s)))) AS ws
  FROM ordered o JOIN brk b USING (airing_id) JOIN buy USING (media_id)
  JOIN panel p ON p.resp_id = o.resp_id AND p.date = b.date AND buy.sex IN (-1, p.sex) AND p.age BETWEEN low AND high GROUP BY ALL
),
u AS (SELECT media_id, date, sum(weight) AS u FROM buy JOIN panel p ON buy.sex IN (-1, p.sex) AND p.age BETWEEN low AND high GROUP BY ALL),
rating AS (SELECT airing_id, place, 100 * ws / (a1 - a0) / u AS r FROM seen JOIN brk USING (airing_id) JOIN u USING (media_id, date)),
points AS (
  SELECT s.media_id, r.place, sum(r * standard_seconds / 20) AS points FROM spot s JOIN rating r ON r.airing_id = s.break_id GROUP BY ALL
),
total AS (SELECT media_id, points AS whole FROM points WHERE place = 'any')
SELECT m.media_id, place.place, (SELECT count(*) FROM spot s WHERE s.media_id = m.media_id) AS quantity,
       coalesce(points, 0) AS stand_sales_rtg_pct_sum, CASE WHEN whole > 0 THEN 100 * coalesce(points, 0) / whole END AS place_pct
FROM media_catalog m CROSS JOIN place LEFT JOIN points p ON p.media_id = m.media_id AND p.place = place.place LEFT JOIN total t ON t.media_id = m.media_id
WHERE m.kind = 'tv'
