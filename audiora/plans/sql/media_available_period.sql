-- First and last research date and number of dates with sessions per medium.
WITH s AS (
  SELECT media_id, DATE '1970-01-01' + CAST(floor((epoch(start_ts) - 18000) / 86400) AS INTEGER) AS d FROM media_sessions
  WHERE end_ts IS NOT NULL AND end_ts > start_ts AND media_id IN (SELECT media_id FROM media_catalog)
)
SELECT media_id, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS days FROM s GROUP BY media_id
