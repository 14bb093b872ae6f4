SELECT w.season_week, w.week_rank, s.sold
FROM (SELECT season_week, CAST(dense_rank() OVER (ORDER BY season_week DESC) AS INTEGER) AS week_rank FROM (SELECT DISTINCT season_week FROM (SELECT DISTINCT season_week, date FROM share_rotation
   WHERE date <= (SELECT max(archive_date) FROM farm_produce) AND group_id IS NOT NULL AND group_id <> 'skip') aw) an) w
LEFT JOIN (SELECT DISTINCT season_week, sold FROM sales_only WHERE item = 'Lettuce - Salad Mix' AND sold IS NOT NULL AND sold <> '') s
  ON s.season_week = w.season_week
WHERE EXISTS (SELECT 1 FROM (SELECT DISTINCT item FROM (SELECT * FROM master_item_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c WHERE item IS NOT NULL) c WHERE item = 'Lettuce - Salad Mix')
