SELECT c.item, c.farm, t.detail, (c.farm || CASE t.detail WHEN 'Primary' THEN '*' WHEN 'Primary - Specialty' THEN '**' WHEN 'Secondary' THEN '***' WHEN 'Secondary - Specialty' THEN '****' ELSE '' END) AS farm_label, c.a AS value
FROM (SELECT item, farm, sum(availability) AS a, CASE WHEN count(order_qty) = count(*) THEN sum(order_qty) END AS o
   FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s WHERE date >= (SELECT min(date) FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s) AND date <= (SELECT max(archive_date) FROM farm_produce) GROUP BY item, farm) c
LEFT JOIN (SELECT DISTINCT farm, detail FROM (SELECT * FROM farmer_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c) t ON t.farm IS NOT DISTINCT FROM c.farm
WHERE c.a > 0
