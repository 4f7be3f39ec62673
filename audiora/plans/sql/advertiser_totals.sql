-- Spots, GRP, standard GRP, rating sum, seconds and consolidated cost per advertiser.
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
adv AS (SELECT DISTINCT airing_id, unnest(advertisers) AS advertiser FROM airings WHERE issue_type = 'AD'),
cost AS (
  SELECT airing_id, CASE WHEN pricing = 'MINUTE' THEN cost_min_rub WHEN pricing = 'GRP' THEN cost_grp_rub END AS c FROM airings
)
SELECT adv.advertiser, count(*) AS quantity, sum(a.rtg_pct) AS grp, sum(a.rtg_pct * a.standard_seconds / 20) AS stand_grp,
       sum(a.rtg000) AS rtg000_sum, sum(a.duration) AS duration_sum, CAST(sum(cost.c) AS DECIMAL(28, 2)) AS consolidated_rub_sum
FROM adv JOIN aud a USING (airing_id) LEFT JOIN cost USING (airing_id)
WHERE adv.advertiser IS NOT NULL
GROUP BY adv.advertiser
