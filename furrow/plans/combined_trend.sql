SELECT date, availability, order_qty, CASE WHEN order_qty IS NULL THEN NULL WHEN availability IS NULL OR availability = 0 THEN CASE WHEN order_qty > 0 THEN 1.0 ELSE 0.0 END ELSE order_qty / availability END AS ratio FROM (
  SELECT date, sum(availability) AS availability, sum(order_qty) AS order_qty FROM (SELECT season_week, date AS date, item, per, availability, order_qty FROM (SELECT w.season_week, w.date, i.item, u.per,
          coalesce(t.availability, 0) AS availability, coalesce(t.order_qty, 0) AS order_qty
   FROM (SELECT DISTINCT season_week, date FROM share_rotation
   WHERE date <= (SELECT max(archive_date) FROM farm_produce) AND group_id IS NOT NULL AND group_id <> 'skip') w
   CROSS JOIN (SELECT DISTINCT item FROM farm_produce WHERE item IS NOT NULL AND (av_min > 0 OR av_max > 0)) i
   LEFT JOIN (SELECT DISTINCT item, preferred_per_value AS per FROM (SELECT * FROM master_item_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c) u ON u.item = i.item
   LEFT JOIN (SELECT item, season_week, sum(availability) AS availability, CASE WHEN count(order_qty) = count(*) THEN sum(order_qty) END AS order_qty
   FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s GROUP BY item, season_week) t ON t.item = i.item AND t.season_week = w.season_week) ws WHERE date >= (SELECT min(date) FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s) AND date <= (SELECT max(archive_date) FROM farm_produce)) r GROUP BY date) x
