SELECT item, rank, CASE WHEN is_top THEN item ELSE '' END AS item_label,
       (CASE WHEN (CASE WHEN (cost) IS NULL THEN NULL WHEN (cost) - floor((cost) * 100) / 100 < ceil((cost) * 100) / 100 - (cost) THEN floor((cost) * 100) / 100 WHEN ceil((cost) * 100) / 100 - (cost) < (cost) - floor((cost) * 100) / 100 THEN ceil((cost) * 100) / 100 WHEN floor((cost) * 100) % 2 = 0 THEN floor((cost) * 100) / 100 ELSE ceil((cost) * 100) / 100 END) < 0 THEN '-$' || format('{:,.2f}', -(CASE WHEN (cost) IS NULL THEN NULL WHEN (cost) - floor((cost) * 100) / 100 < ceil((cost) * 100) / 100 - (cost) THEN floor((cost) * 100) / 100 WHEN ceil((cost) * 100) / 100 - (cost) < (cost) - floor((cost) * 100) / 100 THEN ceil((cost) * 100) / 100 WHEN floor((cost) * 100) % 2 = 0 THEN floor((cost) * 100) / 100 ELSE ceil((cost) * 100) / 100 END)) ELSE '$' || format('{:,.2f}', (CASE WHEN (cost) IS NULL THEN NULL WHEN (cost) - floor((cost) * 100) / 100 < ceil((cost) * 100) / 100 - (cost) THEN floor((cost) * 100) / 100 WHEN ceil((cost) * 100) / 100 - (cost) < (cost) - floor((cost) * 100) / 100 THEN ceil((cost) * 100) / 100 WHEN floor((cost) * 100) % 2 = 0 THEN floor((cost) * 100) / 100 ELSE ceil((cost) * 100) / 100 END)) END) AS cost_text, count, (CAST(CAST(round((CASE WHEN (share) IS NULL THEN NULL WHEN (share) - floor((share) * 100) / 100 < ceil((share) * 100) / 100 - (share) THEN floor((share) * 100) / 100 WHEN ceil((share) * 100) / 100 - (share) < (share) - floor((share) * 100) / 100 THEN ceil((share) * 100) / 100 WHEN floor((share) * 100) % 2 = 0 THEN floor((share) * 100) / 100 ELSE ceil((share) * 100) / 100 END) * 100) AS BIGINT) AS VARCHAR) || '%') AS percent_text
FROM (SELECT item, cost, count,
       count / sum(count) OVER (PARTITION BY item) AS share,
       cost = max(cost) OVER (PARTITION BY item) AS is_top,
       CAST(row_number() OVER (PARTITION BY item ORDER BY cost DESC) AS INTEGER) AS rank
FROM (SELECT item, cost, count(*) AS count FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL AND cost IS NOT NULL) p WHERE item IS NOT NULL GROUP BY item, cost) c) d
