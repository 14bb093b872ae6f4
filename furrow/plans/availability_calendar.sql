with weeks as (
  select distinct season_week, cast(split_part(season_week, '.', 2) as int) as week from share_rotation
  where date <= (select max(archive_date) from farm_produce) and group_id <> 'skip' and regexp_full_match(season_week, '[0-9]+\.[0-9]+')
), items as (select distinct item from farm_produce where item is not null and (av_max > 0 or av_min > 0)),
weekly as (select item, season_week, sum(coalesce(av_max, av_min)) as quantity from farm_produce group by all)
select item, week, count(*) as seasons, count(*) filter (where quantity > 0) as seasons_offered, avg(coalesce(quantity, 0)) as avg_quantity
from items cross join weeks left join weekly using (item, season_week)
group by all
