SELECT item, category, preferred_per_value, case_size, farmer_dashboard_notes, item_code, snapshot_date FROM master_item_list WHERE snapshot_date = (SELECT max(archive_date) FROM farm_produce)
