-- Collection rules in force on 2026-03-15, found by resource or name, from the sixth on.
SELECT * FROM (
SELECT CAST(row_number() OVER (ORDER BY date_from DESC, rule_id) AS INTEGER) AS position, rule_id, r.media_id, name, resource_id, holding_id, theme_id, host, app_code, date_from
FROM media_rules r JOIN media_catalog m ON m.media_id = r.media_id AND m.kind = 'web'
WHERE date_from <= DATE '2026-03-15' AND (date_to IS NULL OR date_to >= DATE '2026-03-15')
  AND (resource_id IN (50000, 50001, 50002, 50003) OR regexp_matches(lower(name), '^(news|sport)[0-9]+'))
) WHERE position > 5
