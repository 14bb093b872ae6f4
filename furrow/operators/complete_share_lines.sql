SELECT season_week, item, group_id, amt_share, prcnt_amnt, unit, list_date FROM (SELECT * FROM weekly_share_lists WHERE item IS NOT NULL AND amt_share IS NOT NULL AND prcnt_amnt IS NOT NULL) l
