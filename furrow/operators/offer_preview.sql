SELECT line_id, farm, item, season_week, date, av_min, av_max, order_qty, cost, unit, case_price,
       offer_source, offer_status, farm_notes, archive_date
FROM farm_produce
ORDER BY line_id, farm, item, season_week, date, av_min, av_max, order_qty, cost, unit, case_price,
         offer_source, offer_status, farm_notes, archive_date
LIMIT 6
