-- Mean daily reach and mean Monday-to-Sunday weekly reach (Thursday weights) of each TV channel.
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
targets AS (SELECT 'All' AS target UNION ALL SELECT 'W25-54'),
vt AS (SELECT v.*, t.target FROM v JOIN targets t ON t.target = 'All' OR (v.sex = 2 AND v.age BETWEEN 25 AND 54)),
pt AS (SELECT p.*, t.target FROM panel p JOIN targets t ON t.target = 'All' OR (p.sex = 2 AND p.age BETWEEN 25 AND 54)),
u AS (SELECT target, sum(weight) AS u_sum FROM pt GROUP BY target),
daily AS (SELECT media_id, target, sum(weight) AS ds FROM vt WHERE secs >= 60 GROUP BY ALL),
wk AS (
  SELECT resp_id, media_id, date_trunc('week', date) AS wk FROM v GROUP BY ALL HAVING sum(secs) >= 60
),
thu AS (SELECT pt.*, date_trunc('week', date) AS wk FROM pt WHERE isodow(date) = 4),
weekly AS (
  SELECT wk.media_id, thu.target, sum(thu.weight) AS ws FROM wk JOIN thu ON thu.resp_id = wk.resp_id AND thu.wk = wk.wk
  GROUP BY ALL
)
SELECT tv.media_id, t.target, coalesce(d.ds, 0) / 28 / 1000 AS av_reach000, 100 * coalesce(d.ds, 0) / u.u_sum AS av_reach_pct,
       coalesce(wr.ws, 0) / 4 / 1000 AS av_wk_reach000
FROM tv CROSS JOIN targets t
LEFT JOIN daily d ON d.media_id = tv.media_id AND d.target = t.target
LEFT JOIN weekly wr ON wr.media_id = tv.media_id AND wr.target = t.target
LEFT JOIN u ON u.target = t.target
