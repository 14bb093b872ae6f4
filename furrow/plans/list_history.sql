with entries as (
  select 'item' as list_name, item as name, preferred_per_value as value, snapshot_date from master_item_list
  union select 'farm', farm, detail, snapshot_date from farmer_list
  union select 'group', group_id, null, snapshot_date from share_list
), copies as (
  select list_name, snapshot_date, row_number() over (partition by list_name order by snapshot_date) as copy,
         max(snapshot_date) over (partition by list_name) as latest
  from (select distinct list_name, snapshot_date from entries)
), runs as (
  select *, copy - row_number() over (partition by list_name, name, value order by snapshot_date) as run
  from entries join copies using (list_name, snapshot_date) where name is not null
)
select list_name, name, value, min(snapshot_date) as valid_from, max(snapshot_date) as valid_to, max(snapshot_date) = any_value(latest) as is_current
from runs group by list_name, name, value, run
