WITH d AS (
  SELECT s.item, s.farm, s.availability, c.date AS cal_date
  FROM (SELECT *, coalesce(av_max, av_min) AS availability FROM farm_produce WHERE coalesce(av_max, av_min) IS NOT NULL) s LEFT JOIN (SELECT DISTINCT season_week, date FROM share_rotation) c ON c.season_week = s.season_week)
SELECT item, farm, sum(availability) AS value FROM d
WHERE cal_date >= (SELECT min(cal_date) FROM d) AND cal_date <= (SELECT max(archive_date) FROM farm_produce)
GROUP BY item, farm
