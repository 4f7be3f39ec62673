-- Rating and share of each channel and of all TV per minute, by cutting every run into the minutes it touches.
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
ot AS (SELECT *, max(e) OVER (PARTITION BY resp_id, dn ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM present),
gt AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END) OVER (PARTITION BY resp_id, dn ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g FROM ot),
every AS (
  SELECT resp_id, media_id, dn, s - dn * 86400 AS s, e - dn * 86400 AS e FROM runs
  UNION ALL SELECT resp_id, NULL, dn, min(s) - dn * 86400, max(e) - dn * 86400 FROM gt GROUP BY resp_id, dn, g
),
cut AS (SELECT *, unnest(range(s // 60, (e - 1) // 60 + 1)) AS minute FROM every),
m AS (
  SELECT media_id, minute, sum(p.weight * (least(e, minute * 60 + 60) - greatest(s, minute * 60))) AS ws
  FROM cut JOIN panel p ON p.resp_id = cut.resp_id AND p.date = DATE '1970-01-01' + CAST(cut.dn AS INTEGER) GROUP BY ALL
),
grid AS (
  SELECT media_id, unnest(range(300, 1740)) AS minute FROM (SELECT media_id FROM tv UNION ALL SELECT NULL)
),
z AS (
  SELECT grid.media_id, grid.minute, coalesce(m.ws, 0) AS ws FROM grid
  LEFT JOIN m ON m.minute = grid.minute AND m.media_id IS NOT DISTINCT FROM grid.media_id
)
SELECT media_id, CAST(minute AS INTEGER) AS minute, ws / 28 / 60 / 1000 AS rtg000, 100 * ws / (60 * (SELECT sum(weight) FROM panel)) AS rtg_pct,
       CASE WHEN media_id IS NOT NULL THEN 100 * ws / nullif(sum(ws) FILTER (media_id IS NOT NULL) OVER (PARTITION BY minute), 0) END AS share
FROM z
