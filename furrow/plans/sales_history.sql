SELECT i.item, translate(i.item, '- ', '_') AS slug, w.season_week, s.sold
FROM (SELECT DISTINCT item FROM (SELECT * FROM master_item_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c WHERE item IS NOT NULL) i
CROSS JOIN (SELECT DISTINCT season_week FROM (SELECT DISTINCT season_week, date FROM share_rotation
   WHERE date <= (SELECT max(archive_date) FROM farm_produce) AND group_id IS NOT NULL AND group_id <> 'skip') aw) w
LEFT JOIN (SELECT DISTINCT item, season_week, sold FROM sales_only WHERE sold IS NOT NULL AND sold <> '') s
  ON s.item = i.item AND s.season_week = w.season_week
WHERE true
