SELECT line_id, farm, item, season_week, date, av_min, av_max FROM farm_produce WHERE av_min > 0 OR av_max > 0
