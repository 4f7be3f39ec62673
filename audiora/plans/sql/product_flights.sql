-- Weekly reach of each product on each channel, on the weights of the lower median of its spots' days.
WITH tv AS (SELECT DISTINCT media_id FROM media_catalog WHERE kind = 'tv'),
panel AS (
  SELECT resp_id, date, any_value(weight) AS weight, any_value(sex) AS sex, any_value(age) AS age
  FROM panel_days WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY resp_id, date
),
ses AS (
  SELECT resp_id, media_id, CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e
  FROM media_sessions
  WHERE end_ts IS NOT NULL AND end_ts > start_ts AND media_id IN (SELECT media_id FROM tv)
),
days AS (
  SELECT resp_id, media_id, dn, greatest(s, dn * 86400 + 18000) AS s, least(e, dn * 86400 + 104400) AS e
  FROM (SELECT *, unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT),
                               CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn FROM ses)
),
present AS (
  SELECT d.* FROM days d JOIN panel p ON p.resp_id = d.resp_id AND p.date = DATE '1970-01-01' + CAST(d.dn AS INTEGER)
),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM present
),
grouped AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY resp_id, media_id, dn ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run_no
  FROM ordered
),
runs AS (SELECT resp_id, media_id, dn, min(s) AS s, max(e) AS e FROM grouped GROUP BY resp_id, media_id, dn, run_no),
air AS (
  SELECT *, CAST(epoch(start_ts) AS BIGINT) AS a0, CAST(epoch(end_ts) AS BIGINT) AS a1,
         CAST(epoch(end_ts) AS BIGINT) - CAST(epoch(start_ts) AS BIGINT) AS duration,
         DATE '1970-01-01' + CAST(floor((epoch(start_ts) - 18000) / 86400) AS INTEGER) AS adate
  FROM airings
),
air_p AS (SELECT * FROM air WHERE adate BETWEEN DATE '2026-03-02' AND DATE '2026-03-29'),
ov AS (
  SELECT a.airing_id, r.resp_id, sum(least(r.e, a.a1) - greatest(r.s, a.a0)) AS overlap
  FROM runs r JOIN air_p a ON a.media_id = r.media_id AND r.s < a.a1 AND r.e > a.a0
  GROUP BY ALL
),
contacts AS (
  SELECT ov.airing_id, ov.resp_id, ov.overlap, p.weight, p.sex, p.age, ov.overlap >= least(60, a.duration) AS contact
  FROM ov JOIN air_p a USING (airing_id) JOIN panel p ON p.resp_id = ov.resp_id AND p.date = a.adate
),
spot AS (
  SELECT DISTINCT airing_id, media_id, adate, CAST(date_trunc('week', adate) AS DATE) AS week, unnest(products) AS product
  FROM air_p WHERE issue_type = 'AD'
),
named AS (SELECT * FROM spot WHERE product IS NOT NULL),
flight AS (
  SELECT week, media_id, product, quantile_disc(DISTINCT adate, 0.5) AS base_date, count(*) AS quantity
  FROM named GROUP BY ALL
),
person AS (
  SELECT n.week, n.media_id, n.product, c.resp_id, count(*) AS k
  FROM named n JOIN contacts c USING (airing_id) WHERE c.contact GROUP BY ALL
),
agg AS (
  SELECT f.week, f.media_id, f.product, sum(p.weight) AS r, sum(p.weight * k) AS o
  FROM flight f JOIN person USING (week, media_id, product) JOIN panel p ON p.resp_id = person.resp_id AND p.date = f.base_date GROUP BY ALL
),
u AS (SELECT date AS base_date, sum(weight) AS u FROM panel GROUP BY date)
SELECT week, media_id, product, base_date, quantity, coalesce(r, 0) / 1000 AS cum_reach000, 100 * coalesce(r, 0) / u AS cum_reach_pct,
       coalesce(o, 0) / 1000 AS ots000, o / r AS frequency
FROM flight LEFT JOIN agg USING (week, media_id, product) LEFT JOIN u USING (base_date)
