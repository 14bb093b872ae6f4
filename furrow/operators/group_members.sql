SELECT season_week, group_id, CAST(CASE WHEN count(members) = count(*) THEN sum(members) END AS BIGINT) AS members, count(*) AS slots FROM share_numbers GROUP BY season_week, group_id
