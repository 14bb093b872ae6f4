with as_of as (select max(archive_date) as day from farm_produce),
members as (select distinct group_id from share_list, as_of where snapshot_date = day and group_id is not null),
weeks as (select distinct season_week from share_rotation, as_of where date <= day and group_id <> 'skip'),
items as (select distinct item from master_item_list, as_of where snapshot_date = day and category in ('Produce - Vegetables', 'Produce - Fruits')
            and item is not null),
lists as (
  select distinct season_week, item, group_id from weekly_share_lists
  where amt_share is not null and prcnt_amnt is not null and group_id in (select group_id from members)
)
select season_week, item, count(group_id) as groups, count(group_id) / nullif((select count(*) from members), 0) as fraction
from weeks cross join items left join lists using (season_week, item)
group by all
