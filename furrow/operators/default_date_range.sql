SELECT (SELECT min(date) FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s) AS start, (SELECT max(archive_date) FROM farm_produce) AS "end"
