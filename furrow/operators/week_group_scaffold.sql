SELECT season_week, group_id FROM (SELECT DISTINCT season_week, group_id FROM weekly_share_lists
   WHERE item IS NOT NULL AND season_week IN (SELECT season_week FROM (SELECT DISTINCT season_week FROM (SELECT DISTINCT season_week, date FROM share_rotation
   WHERE date <= (SELECT max(archive_date) FROM farm_produce) AND group_id IS NOT NULL AND group_id <> 'skip') aw) an)) wg
