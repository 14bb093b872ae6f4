SELECT 'available' AS metric, item, farm, detail, farm_label, CAST(value AS DOUBLE) AS value FROM (SELECT c.item, c.farm, t.detail, (c.farm || CASE t.detail WHEN 'Primary' THEN '*' WHEN 'Primary - Specialty' THEN '**' WHEN 'Secondary' THEN '***' WHEN 'Secondary - Specialty' THEN '****' ELSE '' END) AS farm_label, c.a AS value
FROM (SELECT item, farm, sum(availability) AS a, CASE WHEN count(order_qty) = count(*) THEN sum(order_qty) END AS o
   FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s WHERE date >= (SELECT min(date) FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s) AND date <= (SELECT max(archive_date) FROM farm_produce) GROUP BY item, farm) c
LEFT JOIN (SELECT DISTINCT farm, detail FROM (SELECT * FROM farmer_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c) t ON t.farm IS NOT DISTINCT FROM c.farm
WHERE c.a > 0) available
UNION ALL
SELECT 'ordered' AS metric, item, farm, detail, farm_label, CAST(value AS DOUBLE) AS value FROM (SELECT c.item, c.farm, t.detail, (c.farm || CASE t.detail WHEN 'Primary' THEN '*' WHEN 'Primary - Specialty' THEN '**' WHEN 'Secondary' THEN '***' WHEN 'Secondary - Specialty' THEN '****' ELSE '' END) AS farm_label, c.o AS value
FROM (SELECT item, farm, sum(availability) AS a, CASE WHEN count(order_qty) = count(*) THEN sum(order_qty) END AS o
   FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s WHERE date >= (SELECT min(date) FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s) AND date <= (SELECT max(archive_date) FROM farm_produce) GROUP BY item, farm) c
LEFT JOIN (SELECT DISTINCT farm, detail FROM (SELECT * FROM farmer_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c) t ON t.farm IS NOT DISTINCT FROM c.farm
WHERE c.o > 0) ordered
UNION ALL
SELECT 'order_rate' AS metric, item, farm, detail, farm_label, CAST(value AS DOUBLE) AS value FROM (SELECT c.item, c.farm, t.detail, (c.farm || CASE t.detail WHEN 'Primary' THEN '*' WHEN 'Primary - Specialty' THEN '**' WHEN 'Secondary' THEN '***' WHEN 'Secondary - Specialty' THEN '****' ELSE '' END) AS farm_label, CAST(round((CASE WHEN (CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) IS NULL THEN NULL WHEN (CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) - floor((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 < ceil((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 - (CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) THEN floor((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 WHEN ceil((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 - (CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) < (CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) - floor((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 THEN ceil((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 WHEN floor((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) % 2 = 0 THEN floor((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 ELSE ceil((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 END) * 100) AS BIGINT) AS value
FROM (SELECT item, farm, sum(availability) AS a, CASE WHEN count(order_qty) = count(*) THEN sum(order_qty) END AS o
   FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s WHERE date >= (SELECT min(date) FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s) AND date <= (SELECT max(archive_date) FROM farm_produce) GROUP BY item, farm) c
LEFT JOIN (SELECT DISTINCT farm, detail FROM (SELECT * FROM farmer_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c) t ON t.farm IS NOT DISTINCT FROM c.farm
WHERE c.o IS NOT NULL AND CAST(round((CASE WHEN (CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) IS NULL THEN NULL WHEN (CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) - floor((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 < ceil((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 - (CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) THEN floor((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 WHEN ceil((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 - (CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) < (CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) - floor((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 THEN ceil((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 WHEN floor((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) % 2 = 0 THEN floor((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 ELSE ceil((CASE WHEN c.o IS NULL THEN NULL WHEN c.a = 0 THEN CASE WHEN c.o > 0 THEN 1.0 ELSE 0.0 END ELSE c.o / c.a END) * 100) / 100 END) * 100) AS BIGINT) <> 0) order_rate
