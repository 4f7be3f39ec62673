-- Rate-card, GRP-price and consolidated costs of every spot.
SELECT airing_id, pricing, cost_min_rub, cost_min_usd, cost_grp_rub, cost_grp_usd,
       CASE WHEN pricing = 'MINUTE' THEN cost_min_rub WHEN pricing = 'GRP' THEN cost_grp_rub END AS consolidated_rub,
       CASE WHEN pricing = 'MINUTE' THEN cost_min_usd WHEN pricing = 'GRP' THEN cost_grp_usd END AS consolidated_usd
FROM airings WHERE issue_type = 'AD'
