-- One row per advertised product of each spot.
SELECT airing_id, CAST(i AS INTEGER) AS position, advertisers[i] AS advertiser, brands[i] AS brand, products[i] AS product,
       categories[i] AS category, media_id, start_ts
FROM (SELECT *, unnest(range(1, greatest(coalesce(len(advertisers), 0), coalesce(len(brands), 0), coalesce(len(products), 0), coalesce(len(categories), 0)) + 1)) AS i
      FROM airings WHERE issue_type = 'AD')
