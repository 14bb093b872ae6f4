SELECT farm, item, sum(availability) AS availability, CASE WHEN count(order_qty) = count(*) THEN sum(order_qty) END AS order_qty, count(*) AS lines
FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s GROUP BY farm, item
