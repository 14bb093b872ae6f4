SELECT item, translate(item, '- ', '_') AS slug, count(*) OVER (PARTITION BY translate(item, '- ', '_')) AS shared FROM (SELECT DISTINCT item FROM (SELECT * FROM master_item_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c WHERE item IS NOT NULL) c
