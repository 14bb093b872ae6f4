SELECT f.line_id, f.season_week, c.date AS cal_date
FROM farm_produce f LEFT JOIN (SELECT DISTINCT season_week, date FROM share_rotation) c ON c.season_week = f.season_week
