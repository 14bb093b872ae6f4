SELECT f.farm, t.detail, (f.farm || CASE t.detail WHEN 'Primary' THEN '*' WHEN 'Primary - Specialty' THEN '**' WHEN 'Secondary' THEN '***' WHEN 'Secondary - Specialty' THEN '****' ELSE '' END) AS farm_label
FROM (SELECT DISTINCT farm FROM farm_produce WHERE farm IS NOT NULL) f LEFT JOIN (SELECT DISTINCT farm, detail FROM (SELECT * FROM farmer_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)) c) t ON t.farm = f.farm
