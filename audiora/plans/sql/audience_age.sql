-- Viewing-time-weighted mean age of each TV channel audience in the band.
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
v AS (SELECT m.*, p.weight, p.sex, p.age, p.income, p.city FROM m JOIN panel p USING (resp_id, date))
SELECT media_id, sum(weight * secs * age) / sum(weight * secs) AS avg_age FROM v GROUP BY media_id
