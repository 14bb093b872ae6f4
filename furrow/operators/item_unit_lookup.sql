SELECT o.item, u.per FROM (SELECT DISTINCT item FROM farm_produce WHERE item IS NOT NULL AND (av_min > 0 OR av_max > 0)) o LEFT JOIN (SELECT DISTINCT item, preferred_per_value AS per FROM (SELECT * FROM master_item_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c) u ON u.item = o.item
