SELECT c.item, c.category, c.preferred_per_value AS per,
       coalesce(c.farmer_dashboard_notes, 'FILL ME IN PLEASE!!!') AS note,
       s.avg_cost, s.p75, s.p50, s.p25
FROM (SELECT * FROM master_item_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c
LEFT JOIN (SELECT item, CAST(CAST(sum(CAST(cost AS DECIMAL(24,10))) AS VARCHAR) AS DOUBLE) / count(*) AS avg_cost, quantile_cont(cost, 0.75) AS p75,
          quantile_cont(cost, 0.5) AS p50, quantile_cont(cost, 0.25) AS p25
   FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL AND cost IS NOT NULL) p GROUP BY item) s ON s.item = c.item
WHERE true
