SELECT 'farm_produce' AS table_name, CASE WHEN count(archive_date) = count(*) THEN max(archive_date) END AS max_date, count(*) AS rows FROM farm_produce
UNION ALL
SELECT 'master_item_list' AS table_name, CASE WHEN count(snapshot_date) = count(*) THEN max(snapshot_date) END AS max_date, count(*) AS rows FROM master_item_list
UNION ALL
SELECT 'share_list' AS table_name, CASE WHEN count(snapshot_date) = count(*) THEN max(snapshot_date) END AS max_date, count(*) AS rows FROM share_list
UNION ALL
SELECT 'farmer_list' AS table_name, CASE WHEN count(snapshot_date) = count(*) THEN max(snapshot_date) END AS max_date, count(*) AS rows FROM farmer_list
