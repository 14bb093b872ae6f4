SELECT * FROM (SELECT l.season_week, l.item, l.group_id, l.amt_share, l.prcnt_amnt, g.members,
          CAST(ceil(l.prcnt_amnt * CAST(g.members AS DOUBLE)) AS BIGINT) AS served,
          CAST(CAST(ceil(l.prcnt_amnt * CAST(g.members AS DOUBLE)) AS BIGINT) <> g.members AS INTEGER) AS partial
   FROM (SELECT * FROM weekly_share_lists WHERE item IS NOT NULL AND amt_share IS NOT NULL AND prcnt_amnt IS NOT NULL) l LEFT JOIN (SELECT season_week, group_id, CAST(CASE WHEN count(members) = count(*) THEN sum(members) END AS BIGINT) AS members
   FROM share_numbers GROUP BY season_week, group_id) g
     ON l.season_week = g.season_week AND l.group_id IS NOT DISTINCT FROM g.group_id) m
