WITH c AS (SELECT item, cost, count(*) AS count FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL AND cost IS NOT NULL) p WHERE item IS NOT NULL GROUP BY item, cost),
f AS (SELECT item, cost, count, min(cost) OVER (PARTITION BY item) AS lo, max(cost) OVER (PARTITION BY item) AS hi FROM c),
g AS (SELECT *, (hi - lo) / 30 AS w, CASE WHEN hi = lo THEN 0 ELSE floor((cost - lo) / ((hi - lo) / 30)) END AS g FROM f),
b AS (SELECT *, CASE WHEN hi = lo THEN 0 ELSE greatest(0, least(29,
        CASE WHEN lo + g * w > cost THEN g - 1 WHEN lo + (g + 1) * w <= cost THEN g + 1 ELSE g END)) END AS bin FROM g)
SELECT item, CAST(bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + bin * w END AS bin_start,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin + 1) * w END AS bin_end,
       CAST(sum(count) AS BIGINT) AS lines
FROM b GROUP BY item, bin, bin_start, bin_end
