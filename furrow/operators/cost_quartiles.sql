SELECT item, count(*) AS lines, CAST(CAST(sum(CAST(cost AS DECIMAL(24,10))) AS VARCHAR) AS DOUBLE) / count(*) AS avg_cost, quantile_cont(cost, 0.75) AS p75,
       quantile_cont(cost, 0.5) AS p50, quantile_cont(cost, 0.25) AS p25, max(cost) AS max_cost
FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL AND cost IS NOT NULL) p GROUP BY item
