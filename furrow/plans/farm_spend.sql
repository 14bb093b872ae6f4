select cast(split_part(season_week, '.', 1) as int) as season, farm, item, sum(order_qty) as ordered,
       sum(order_qty * cost) as spend, coalesce(sum(order_qty) filter (where cost is null), 0) as unpriced
from farm_produce
where coalesce(av_max, av_min) is not null and order_qty > 0 and regexp_full_match(season_week, '[0-9]+\.[0-9]+')
group by all
