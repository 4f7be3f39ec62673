-- People in each band of contacts with an advertiser after every spot: contacts are counted anew up to each spot.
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
adv AS (SELECT DISTINCT airing_id, unnest(advertisers) AS advertiser FROM air_p WHERE issue_type = 'AD'),
seqd AS (
  SELECT advertiser, airing_id, row_number() OVER (PARTITION BY advertiser ORDER BY start_ts, airing_id) AS seq
  FROM adv JOIN air_p USING (airing_id) WHERE advertiser IS NOT NULL
),
base AS (SELECT resp_id, weight FROM panel WHERE date = DATE '2026-03-15'),
bu AS (SELECT sum(weight) AS u FROM base),
hit AS (SELECT s.advertiser, s.seq, c.resp_id, b.weight FROM seqd s JOIN contacts c USING (airing_id) JOIN base b USING (resp_id) WHERE c.contact),
upto AS (
  SELECT s.advertiser, s.seq, h.resp_id, any_value(h.weight) AS weight, count(*) AS n
  FROM seqd s JOIN hit h ON h.advertiser = s.advertiser AND h.seq <= s.seq GROUP BY ALL
),
bands AS (SELECT * FROM (VALUES ('1+', 1, 1000000), ('2+', 2, 1000000), ('3+', 3, 1000000), ('3-5', 3, 5), ('6-10', 6, 10), ('11+', 11, 1000000)) t(band, lo, hi)),
agg AS (SELECT advertiser, seq, band, sum(weight) AS w FROM upto JOIN bands ON n BETWEEN lo AND hi GROUP BY ALL)
SELECT s.advertiser, CAST(s.seq AS BIGINT) AS seq, s.airing_id, bands.band,
       coalesce(agg.w, 0) / 1000 AS freq_dist000, 100 * coalesce(agg.w, 0) / bu.u AS freq_dist_pct
FROM seqd s CROSS JOIN bands CROSS JOIN bu
LEFT JOIN agg ON agg.advertiser = s.advertiser AND agg.seq = s.seq AND agg.band = bands.band
