WITH marks AS (
SELECT 'master_item_list' AS table_name, CASE WHEN count(snapshot_date) = count(*) THEN max(snapshot_date) END AS max_date FROM master_item_list
UNION ALL
SELECT 'share_list' AS table_name, CASE WHEN count(snapshot_date) = count(*) THEN max(snapshot_date) END AS max_date FROM share_list
UNION ALL
SELECT 'farmer_list' AS table_name, CASE WHEN count(snapshot_date) = count(*) THEN max(snapshot_date) END AS max_date FROM farmer_list),
fp AS (SELECT CASE WHEN count(archive_date) = count(*) THEN max(archive_date) END AS as_of FROM farm_produce)
SELECT m.table_name, m.max_date, fp.as_of, coalesce(m.max_date = fp.as_of, false) AS ok FROM marks m CROSS JOIN fp
