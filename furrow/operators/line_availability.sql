SELECT line_id, av_min, av_max, coalesce(av_max, av_min) AS availability FROM farm_produce
