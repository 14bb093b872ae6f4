SELECT item, CAST(dense_rank() OVER (ORDER BY item) AS INTEGER) AS position FROM (SELECT DISTINCT item FROM farm_produce WHERE item IS NOT NULL AND (av_min > 0 OR av_max > 0)) o
