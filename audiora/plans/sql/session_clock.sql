-- Research date, HHMMSS clock on the 05:00-29:00 day, label and ISO weekday of each session start.
WITH s AS (SELECT DISTINCT session_id, CAST(epoch(start_ts) AS BIGINT) AS t FROM media_sessions),
d AS (SELECT session_id, t, CAST(floor((t - 18000) / 86400) AS BIGINT) AS dn FROM s),
c AS (SELECT session_id, dn, t - dn * 86400 AS sec FROM d)
SELECT session_id, DATE '1970-01-01' + CAST(dn AS INTEGER) AS research_date,
       CAST((sec // 3600) * 10000 + ((sec % 3600) // 60) * 100 + sec % 60 AS INTEGER) AS clock,
       lpad(CAST(sec // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((sec % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(sec % 60 AS VARCHAR), 2, '0') AS clock_label,
       CAST(isodow(DATE '1970-01-01' + CAST(dn AS INTEGER)) AS INTEGER) AS weekday
FROM c
