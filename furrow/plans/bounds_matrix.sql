SELECT item, farm, coalesce(CASE WHEN count(av_max) = count(*) THEN sum(av_max) END, CASE WHEN count(av_min) = count(*) THEN sum(av_min) END, 0) AS value
FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s GROUP BY item, farm
