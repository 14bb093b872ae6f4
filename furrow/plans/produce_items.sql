SELECT item, CAST(dense_rank() OVER (ORDER BY item) AS INTEGER) AS position FROM (
  SELECT DISTINCT item FROM (SELECT * FROM master_item_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c
  WHERE item IS NOT NULL AND category IN ('Produce - Vegetables', 'Produce - Fruits')) p
