SELECT w.season_week, w.date, i.item, u.per, coalesce(t.availability, 0) AS availability
FROM (SELECT DISTINCT season_week, date FROM share_rotation
   WHERE date <= (SELECT max(archive_date) FROM farm_produce) AND group_id IS NOT NULL AND group_id <> 'skip') w
CROSS JOIN (SELECT DISTINCT item FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s WHERE item IS NOT NULL) i
LEFT JOIN (SELECT DISTINCT item, preferred_per_value AS per FROM (SELECT * FROM master_item_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c) u ON u.item = i.item
LEFT JOIN (SELECT item, season_week, coalesce(CASE WHEN count(av_max) = count(*) THEN sum(av_max) END, CASE WHEN count(av_min) = count(*) THEN sum(av_min) END, 0) AS availability FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s GROUP BY item, season_week) t
  ON t.item = i.item AND t.season_week = w.season_week
WHERE w.date >= (SELECT min(date) FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s) AND w.date <= (SELECT max(archive_date) FROM farm_produce)
