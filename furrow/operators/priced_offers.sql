SELECT line_id, item, cost, coalesce(av_max, av_min) AS availability, archive_date FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL AND cost IS NOT NULL
