SELECT item, cost, count,
       count / sum(count) OVER (PARTITION BY item) AS share,
       cost = max(cost) OVER (PARTITION BY item) AS is_top,
       CAST(row_number() OVER (PARTITION BY item ORDER BY cost DESC) AS INTEGER) AS rank
FROM (SELECT item, cost, count(*) AS count FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL AND cost IS NOT NULL) p WHERE item IS NOT NULL GROUP BY item, cost) c
