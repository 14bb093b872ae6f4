SELECT line_id, farm, item, season_week, date, av_min, av_max, order_qty, cost, unit, case_price,
       offer_source, offer_status, farm_notes, archive_date, coalesce(av_max, av_min) AS availability
FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL
