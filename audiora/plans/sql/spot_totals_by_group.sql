-- All totals and averages of spots by channel, brand and category; total TV is read off one union per person.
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
per AS (
  SELECT airing_id, sum(weight * overlap) AS wo, sum(CASE WHEN contact THEN weight END) AS rw,
         sum(CASE WHEN contact THEN weight * overlap END) AS wor
  FROM contacts GROUP BY airing_id
),
uni AS (SELECT date, sum(weight) AS u, count(*) AS n FROM panel GROUP BY date),
aud AS (
  SELECT a.*, coalesce(per.wo, 0) AS wo, per.rw, per.wor, uni.u, coalesce(uni.n, 0) AS n,
         coalesce(per.wo, 0) / a.duration / 1000 AS rtg000,
         100 * (coalesce(per.wo, 0) / a.duration / 1000) / (uni.u / 1000) AS rtg_pct,
         coalesce(per.rw, 0) / 1000 AS reach000,
         100 * (coalesce(per.rw, 0) / 1000) / (uni.u / 1000) AS reach_pct
  FROM air_p a LEFT JOIN per USING (airing_id) LEFT JOIN uni ON uni.date = a.adate
),
buy AS (SELECT media_id, buy_sex, buy_age_min, buy_age_max FROM media_catalog),
sw AS (
  SELECT c.airing_id, sum(c.weight * c.overlap) AS swo FROM contacts c JOIN air_p a USING (airing_id) JOIN buy USING (media_id)
  WHERE (buy.buy_sex IS NULL OR c.sex = buy.buy_sex) AND (buy.buy_age_min IS NULL OR c.age >= buy.buy_age_min) AND (buy.buy_age_max IS NULL OR c.age <= buy.buy_age_max)
  GROUP BY ALL
),
su AS (
  SELECT buy.media_id, p.date, sum(p.weight) AS su FROM panel p JOIN buy
    ON (buy.buy_sex IS NULL OR p.sex = buy.buy_sex) AND (buy.buy_age_min IS NULL OR p.age >= buy.buy_age_min) AND (buy.buy_age_max IS NULL OR p.age <= buy.buy_age_max)
  GROUP BY ALL
),
ord_t AS (
  SELECT *, max(e) OVER (PARTITION BY resp_id, dn ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM present
),
grp_t AS (
  SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END) OVER (PARTITION BY resp_id, dn ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g
  FROM ord_t
),
runs_t AS (SELECT resp_id, DATE '1970-01-01' + CAST(dn AS INTEGER) AS date, min(s) AS s, max(e) AS e FROM grp_t GROUP BY resp_id, dn, g),
tot AS (
  SELECT a.airing_id, sum(p.weight * (least(r.e, a.a1) - greatest(r.s, a.a0))) AS total
  FROM runs_t r JOIN air_p a ON r.date = a.adate AND r.s < a.a1 AND r.e > a.a0 JOIN panel p ON p.resp_id = r.resp_id AND p.date = r.date
  WHERE a.issue_type = 'AD' GROUP BY ALL
),
x AS (
  SELECT a.*, coalesce(sw.swo, 0) / a.duration / 1000 AS srtg, su.su, coalesce(tot.total, 0) AS total
  FROM aud a LEFT JOIN sw USING (airing_id) LEFT JOIN su ON su.media_id = a.media_id AND su.date = a.adate LEFT JOIN tot USING (airing_id)
  WHERE a.issue_type = 'AD'
),
lab AS (
  SELECT airing_id, 'channel' AS dimension, CAST(media_id AS VARCHAR) AS value FROM x
  UNION ALL SELECT DISTINCT airing_id, 'brand', unnest(brands) FROM x
  UNION ALL SELECT DISTINCT airing_id, 'category', unnest(categories) FROM x
)
SELECT dimension, value, count(*) AS quantity_sum, CAST(sum(duration) AS BIGINT) AS duration_sum, sum(rtg000) AS rtg000_sum,
       sum(rtg_pct) AS rtg_pct_sum, sum(rtg_pct * standard_seconds / 20) AS stand_rtg_pct_sum, sum(srtg) AS sales_rtg000_sum,
       sum(100 * srtg / (su / 1000)) AS sales_rtg_pct_sum,
       sum(100 * srtg / (su / 1000) * standard_seconds / 20) AS stand_sales_rtg_pct_sum,
       sum(reach000) AS ots000_sum, sum(reach_pct) AS ots_pct_sum, sum(wo / 60) AS taud_sum, sum(wo / 60 / u) AS atv_sum,
       sum(wor / 60 / nullif(rw, 0)) AS atv_reach_sum, sum(rtg000 * duration) / sum(duration) AS rtg000_avg,
       sum(rtg_pct * duration) / sum(duration) AS rtg_pct_avg, sum(total) / sum(duration) / 1000 AS ttv_rtg000_avg,
       avg(reach000) AS ots000_avg, avg(duration) AS duration_avg, 100 * sum(wo) / nullif(sum(total), 0) AS share_avg
FROM lab JOIN x USING (airing_id) WHERE value IS NOT NULL GROUP BY dimension, value
