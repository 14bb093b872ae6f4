SELECT s.group_id, s.season_week, r.served, r.partial_lines,
       CASE WHEN r.served IS NULL THEN NULL WHEN r.partial_lines > 0 THEN CAST(r.served AS VARCHAR) || '_(%)'
            ELSE CAST(r.served AS VARCHAR) END AS label
FROM (SELECT DISTINCT season_week, group_id FROM weekly_share_lists
   WHERE item IS NOT NULL AND season_week IN (SELECT season_week FROM (SELECT DISTINCT season_week FROM (SELECT DISTINCT season_week, date FROM share_rotation
   WHERE date <= (SELECT max(archive_date) FROM farm_produce) AND group_id IS NOT NULL AND group_id <> 'skip') aw) an)) s
LEFT JOIN (SELECT season_week, group_id, CASE WHEN count(served) = count(*) THEN sum(served) END AS served,
          CAST(CASE WHEN count(partial) = count(*) THEN sum(partial) END AS BIGINT) AS partial_lines, max(members) AS members
   FROM (SELECT l.season_week, l.item, l.group_id, l.amt_share, l.prcnt_amnt, g.members,
          CAST(ceil(l.prcnt_amnt * CAST(g.members AS DOUBLE)) AS BIGINT) AS served,
          CAST(CAST(ceil(l.prcnt_amnt * CAST(g.members AS DOUBLE)) AS BIGINT) <> g.members AS INTEGER) AS partial
   FROM (SELECT * FROM (SELECT * FROM weekly_share_lists WHERE item IS NOT NULL AND amt_share IS NOT NULL AND prcnt_amnt IS NOT NULL) l0 WHERE item = 'Lettuce - Salad Mix') l LEFT JOIN (SELECT season_week, group_id, CAST(CASE WHEN count(members) = count(*) THEN sum(members) END AS BIGINT) AS members
   FROM share_numbers GROUP BY season_week, group_id) g
     ON l.season_week = g.season_week AND l.group_id IS NOT DISTINCT FROM g.group_id) m GROUP BY season_week, group_id) r ON r.season_week = s.season_week AND r.group_id IS NOT DISTINCT FROM s.group_id
WHERE EXISTS (SELECT 1 FROM (SELECT DISTINCT item FROM (SELECT * FROM master_item_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c WHERE item IS NOT NULL) c WHERE item = 'Lettuce - Salad Mix')
