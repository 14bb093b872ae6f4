SELECT item, cost, count(*) AS count FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL AND cost IS NOT NULL) p GROUP BY item, cost
