-- Reach of sports programmes by platform and playback, counting the distinct seconds of each airing that a person saw.
WITH panel AS (SELECT resp_id, date, any_value(weight) AS weight FROM panel_days GROUP BY resp_id, date),
air AS (
  SELECT airing_id, media_id, title_id, CAST(epoch(start_ts) AS BIGINT) AS a0, CAST(epoch(end_ts) AS BIGINT) AS a1,
         DATE '1970-01-01' + CAST(floor((epoch(start_ts) - 18000) / 86400) AS INTEGER) AS date
  FROM airings WHERE issue_type = 'PROGRAM' AND genre = 'sport'
),
airp AS (SELECT * FROM air WHERE date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29'),
ses AS (
  SELECT DISTINCT resp_id, media_id, platform, playback, CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e,
         CASE WHEN playback IN (1, 2) THEN CAST(epoch(broadcast_ts) AS BIGINT) - CAST(epoch(start_ts) AS BIGINT) ELSE 0 END AS moved
  FROM media_sessions WHERE end_ts > start_ts
),
days AS (SELECT *, unnest(range(CAST(floor((s - 18000) / 86400) AS BIGINT), CAST(floor((e - 1 - 18000) / 86400) AS BIGINT) + 1)) AS dn FROM ses WHERE moved IS NOT NULL),
credited AS (
  SELECT d.resp_id, media_id, platform, playback, greatest(s, dn * 86400 + 18000) + moved AS s, least(e, dn * 86400 + 104400) + moved AS e
  FROM days d JOIN panel p ON p.resp_id = d.resp_id AND p.date = DATE '1970-01-01' + CAST(dn AS INTEGER)
),
seen AS (
  SELECT c.resp_id, a.airing_id, c.platform, c.playback, unnest(range(greatest(s, a0), least(e, a1))) AS sec
  FROM credited c JOIN airp a ON a.media_id = c.media_id AND c.s < a.a1 AND c.e > a.a0
),
pf AS (SELECT * FROM (VALUES ('all_screens', [1, 2, 3]), ('tv', [1]), ('desktop', [2]), ('mobile', [3]), ('desktop_mobile', [2, 3])) v(platform, codes)),
pb AS (SELECT * FROM (VALUES ('consolidated', NULL), ('live_same_day', [0, 1]), ('later', [2])) v(playback, plays)),
n AS (
  SELECT resp_id, airing_id, pf.platform, pb.playback, count(DISTINCT sec) AS secs
  FROM seen JOIN pf ON list_contains(codes, seen.platform) JOIN pb ON plays IS NULL OR list_contains(plays, seen.playback) GROUP BY ALL
),
r AS (
  SELECT DISTINCT a.date, a.title_id, n.platform, n.playback, n.resp_id FROM n JOIN airp a USING (airing_id) WHERE secs >= least(60, a1 - a0)
),
base AS (SELECT * FROM panel WHERE date = DATE '2026-03-15'),
agg AS (SELECT r.date, title_id, platform, playback, sum(weight) AS w FROM r JOIN base USING (resp_id) GROUP BY ALL),
g AS (SELECT date, title_id, count(*) AS quantity FROM airp GROUP BY ALL)
SELECT g.date, g.title_id, pf.platform, pb.playback, quantity, coalesce(w, 0) / 1000 AS cum_reach000,
       100 * coalesce(w, 0) / (SELECT sum(weight) FROM base) AS cum_reach_pct
FROM g CROSS JOIN pf CROSS JOIN pb LEFT JOIN agg
  ON agg.date = g.date AND agg.title_id IS NOT DISTINCT FROM g.title_id AND agg.platform = pf.platform AND agg.playback = pb.playback
