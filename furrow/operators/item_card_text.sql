WITH card AS (SELECT c.item, c.category, c.preferred_per_value AS per,
       coalesce(c.farmer_dashboard_notes, 'FILL ME IN PLEASE!!!') AS note,
       s.avg_cost, s.p75, s.p50, s.p25
FROM (SELECT * FROM master_item_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c
LEFT JOIN (SELECT item, CAST(CAST(sum(CAST(cost AS DECIMAL(24,10))) AS VARCHAR) AS DOUBLE) / count(*) AS avg_cost, quantile_cont(cost, 0.75) AS p75,
          quantile_cont(cost, 0.5) AS p50, quantile_cont(cost, 0.25) AS p25
   FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL AND cost IS NOT NULL) p GROUP BY item) s ON s.item = c.item
WHERE true),
numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY item ASC NULLS LAST, category ASC NULLS LAST,
                                       per ASC NULLS LAST, note ASC NULLS LAST) AS INTEGER) AS entry
  FROM card)
SELECT entry, 1 AS line, coalesce(item, '') AS item, 'Category' AS names, coalesce(category, '') AS variables FROM numbered
UNION ALL
SELECT entry, 2 AS line, coalesce('', '') AS item, 'Per' AS names, coalesce(per, '') AS variables FROM numbered
UNION ALL
SELECT entry, 3 AS line, coalesce('', '') AS item, 'Note' AS names, coalesce(note, '') AS variables FROM numbered
UNION ALL
SELECT entry, 4 AS line, coalesce('', '') AS item, 'Average Cost' AS names, coalesce((CASE WHEN (CASE WHEN (avg_cost) IS NULL THEN NULL WHEN (avg_cost) - floor((avg_cost) * 100) / 100 < ceil((avg_cost) * 100) / 100 - (avg_cost) THEN floor((avg_cost) * 100) / 100 WHEN ceil((avg_cost) * 100) / 100 - (avg_cost) < (avg_cost) - floor((avg_cost) * 100) / 100 THEN ceil((avg_cost) * 100) / 100 WHEN floor((avg_cost) * 100) % 2 = 0 THEN floor((avg_cost) * 100) / 100 ELSE ceil((avg_cost) * 100) / 100 END) < 0 THEN '-$' || format('{:,.2f}', -(CASE WHEN (avg_cost) IS NULL THEN NULL WHEN (avg_cost) - floor((avg_cost) * 100) / 100 < ceil((avg_cost) * 100) / 100 - (avg_cost) THEN floor((avg_cost) * 100) / 100 WHEN ceil((avg_cost) * 100) / 100 - (avg_cost) < (avg_cost) - floor((avg_cost) * 100) / 100 THEN ceil((avg_cost) * 100) / 100 WHEN floor((avg_cost) * 100) % 2 = 0 THEN floor((avg_cost) * 100) / 100 ELSE ceil((avg_cost) * 100) / 100 END)) ELSE '$' || format('{:,.2f}', (CASE WHEN (avg_cost) IS NULL THEN NULL WHEN (avg_cost) - floor((avg_cost) * 100) / 100 < ceil((avg_cost) * 100) / 100 - (avg_cost) THEN floor((avg_cost) * 100) / 100 WHEN ceil((avg_cost) * 100) / 100 - (avg_cost) < (avg_cost) - floor((avg_cost) * 100) / 100 THEN ceil((avg_cost) * 100) / 100 WHEN floor((avg_cost) * 100) % 2 = 0 THEN floor((avg_cost) * 100) / 100 ELSE ceil((avg_cost) * 100) / 100 END)) END), '') AS variables FROM numbered
UNION ALL
SELECT entry, 5 AS line, coalesce('', '') AS item, '75th % Cost' AS names, coalesce((CASE WHEN (CASE WHEN (p75) IS NULL THEN NULL WHEN (p75) - floor((p75) * 100) / 100 < ceil((p75) * 100) / 100 - (p75) THEN floor((p75) * 100) / 100 WHEN ceil((p75) * 100) / 100 - (p75) < (p75) - floor((p75) * 100) / 100 THEN ceil((p75) * 100) / 100 WHEN floor((p75) * 100) % 2 = 0 THEN floor((p75) * 100) / 100 ELSE ceil((p75) * 100) / 100 END) < 0 THEN '-$' || format('{:,.2f}', -(CASE WHEN (p75) IS NULL THEN NULL WHEN (p75) - floor((p75) * 100) / 100 < ceil((p75) * 100) / 100 - (p75) THEN floor((p75) * 100) / 100 WHEN ceil((p75) * 100) / 100 - (p75) < (p75) - floor((p75) * 100) / 100 THEN ceil((p75) * 100) / 100 WHEN floor((p75) * 100) % 2 = 0 THEN floor((p75) * 100) / 100 ELSE ceil((p75) * 100) / 100 END)) ELSE '$' || format('{:,.2f}', (CASE WHEN (p75) IS NULL THEN NULL WHEN (p75) - floor((p75) * 100) / 100 < ceil((p75) * 100) / 100 - (p75) THEN floor((p75) * 100) / 100 WHEN ceil((p75) * 100) / 100 - (p75) < (p75) - floor((p75) * 100) / 100 THEN ceil((p75) * 100) / 100 WHEN floor((p75) * 100) % 2 = 0 THEN floor((p75) * 100) / 100 ELSE ceil((p75) * 100) / 100 END)) END), '') AS variables FROM numbered
UNION ALL
SELECT entry, 6 AS line, coalesce('', '') AS item, '50th % Cost' AS names, coalesce((CASE WHEN (CASE WHEN (p50) IS NULL THEN NULL WHEN (p50) - floor((p50) * 100) / 100 < ceil((p50) * 100) / 100 - (p50) THEN floor((p50) * 100) / 100 WHEN ceil((p50) * 100) / 100 - (p50) < (p50) - floor((p50) * 100) / 100 THEN ceil((p50) * 100) / 100 WHEN floor((p50) * 100) % 2 = 0 THEN floor((p50) * 100) / 100 ELSE ceil((p50) * 100) / 100 END) < 0 THEN '-$' || format('{:,.2f}', -(CASE WHEN (p50) IS NULL THEN NULL WHEN (p50) - floor((p50) * 100) / 100 < ceil((p50) * 100) / 100 - (p50) THEN floor((p50) * 100) / 100 WHEN ceil((p50) * 100) / 100 - (p50) < (p50) - floor((p50) * 100) / 100 THEN ceil((p50) * 100) / 100 WHEN floor((p50) * 100) % 2 = 0 THEN floor((p50) * 100) / 100 ELSE ceil((p50) * 100) / 100 END)) ELSE '$' || format('{:,.2f}', (CASE WHEN (p50) IS NULL THEN NULL WHEN (p50) - floor((p50) * 100) / 100 < ceil((p50) * 100) / 100 - (p50) THEN floor((p50) * 100) / 100 WHEN ceil((p50) * 100) / 100 - (p50) < (p50) - floor((p50) * 100) / 100 THEN ceil((p50) * 100) / 100 WHEN floor((p50) * 100) % 2 = 0 THEN floor((p50) * 100) / 100 ELSE ceil((p50) * 100) / 100 END)) END), '') AS variables FROM numbered
UNION ALL
SELECT entry, 7 AS line, coalesce('', '') AS item, '25th % Cost' AS names, coalesce((CASE WHEN (CASE WHEN (p25) IS NULL THEN NULL WHEN (p25) - floor((p25) * 100) / 100 < ceil((p25) * 100) / 100 - (p25) THEN floor((p25) * 100) / 100 WHEN ceil((p25) * 100) / 100 - (p25) < (p25) - floor((p25) * 100) / 100 THEN ceil((p25) * 100) / 100 WHEN floor((p25) * 100) % 2 = 0 THEN floor((p25) * 100) / 100 ELSE ceil((p25) * 100) / 100 END) < 0 THEN '-$' || format('{:,.2f}', -(CASE WHEN (p25) IS NULL THEN NULL WHEN (p25) - floor((p25) * 100) / 100 < ceil((p25) * 100) / 100 - (p25) THEN floor((p25) * 100) / 100 WHEN ceil((p25) * 100) / 100 - (p25) < (p25) - floor((p25) * 100) / 100 THEN ceil((p25) * 100) / 100 WHEN floor((p25) * 100) % 2 = 0 THEN floor((p25) * 100) / 100 ELSE ceil((p25) * 100) / 100 END)) ELSE '$' || format('{:,.2f}', (CASE WHEN (p25) IS NULL THEN NULL WHEN (p25) - floor((p25) * 100) / 100 < ceil((p25) * 100) / 100 - (p25) THEN floor((p25) * 100) / 100 WHEN ceil((p25) * 100) / 100 - (p25) < (p25) - floor((p25) * 100) / 100 THEN ceil((p25) * 100) / 100 WHEN floor((p25) * 100) % 2 = 0 THEN floor((p25) * 100) / 100 ELSE ceil((p25) * 100) / 100 END)) END), '') AS variables FROM numbered
