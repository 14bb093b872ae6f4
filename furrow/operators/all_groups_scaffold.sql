SELECT group_id, item FROM (SELECT g.group_id, p.item
   FROM (SELECT DISTINCT group_id FROM (SELECT * FROM share_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c WHERE group_id IS NOT NULL) g
   LEFT JOIN (SELECT DISTINCT item, group_id FROM (SELECT * FROM weekly_share_lists WHERE item IS NOT NULL AND amt_share IS NOT NULL AND prcnt_amnt IS NOT NULL) l
              WHERE item IN (SELECT item FROM (SELECT DISTINCT item FROM (SELECT * FROM master_item_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c WHERE item IS NOT NULL) ci WHERE true)) p
     ON p.group_id = g.group_id) s
