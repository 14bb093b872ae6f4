SELECT season_week, date, CAST(dense_rank() OVER (ORDER BY season_week DESC) AS INTEGER) AS week_rank FROM (SELECT DISTINCT season_week, date FROM share_rotation
   WHERE date <= (SELECT max(archive_date) FROM farm_produce) AND group_id IS NOT NULL AND group_id <> 'skip') a
