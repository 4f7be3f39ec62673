-- Overlap of ordered pairs of TV channels: cumulative on base-day weights and mean daily.
WITH tv AS (SELECT DISTINCT media_id FROM media_catalog WHERE kind = 'tv'),
panel AS (
  SELECT resp_id, date, any_value(weight) AS weight, any_value(sex) AS sex, any_value(age) AS age,
         any_value(income) AS income, any_value(city) AS city, any_value(household_id) AS household_id,
         any_value(household_weight) AS household_weight
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
ses AS (
  SELECT resp_id, media_id, CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e
  FROM media_sessions
  WHERE end_ts IS NOT NULL AND end_ts > start_ts AND media_id IN (SELECT media_id FROM tv)
),
days AS (
  SELECT *, unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT), CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn
  FROM ses
),
band AS (
  SELECT * EXCLUDE (s, e), greatest(s, dn * 86400 + 68400) AS s, least(e, dn * 86400 + 82800) AS e FROM days
),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM band WHERE e > s
),
m AS (
  SELECT resp_id, media_id, DATE '1970-01-01' + CAST(dn AS INTEGER) AS date,
         sum(greatest(0, e - greatest(s, coalesce(prev_end, s)))) AS secs
  FROM ordered GROUP BY ALL
),
v AS (SELECT m.*, p.weight, p.sex, p.age, p.income, p.city FROM m JOIN panel p USING (resp_id, date)),
tot AS (SELECT resp_id, media_id FROM v GROUP BY ALL HAVING sum(secs) >= 60),
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
rb AS (SELECT tot.*, base.weight FROM tot JOIN base USING (resp_id)),
mr AS (SELECT media_id, sum(weight) AS r FROM rb GROUP BY media_id),
cum AS (SELECT a.media_id AS mm, b.media_id AS om, sum(a.weight) AS d FROM rb a JOIN rb b ON a.resp_id = b.resp_id AND a.media_id <> b.media_id GROUP BY ALL),
dd AS (SELECT resp_id, media_id, date, weight FROM v WHERE secs >= 60),
daily AS (SELECT a.media_id AS mm, b.media_id AS om, sum(a.weight) AS d FROM dd a JOIN dd b ON a.resp_id = b.resp_id AND a.date = b.date AND a.media_id <> b.media_id GROUP BY ALL)
SELECT x.media_id AS main_media_id, y.media_id AS other_media_id,
       coalesce(cum.d, 0) / 1000 AS cum_dupl000, 100 * coalesce(cum.d, 0) / mr.r AS cum_dupl_pct,
       coalesce(daily.d, 0) / 28 / 1000 AS dupl_av_reach000
FROM tv x JOIN tv y ON x.media_id <> y.media_id
LEFT JOIN cum ON cum.mm = x.media_id AND cum.om = y.media_id
LEFT JOIN daily ON daily.mm = x.media_id AND daily.om = y.media_id
LEFT JOIN mr ON mr.media_id = x.media_id
