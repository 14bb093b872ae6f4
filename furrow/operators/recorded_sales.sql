SELECT season_week, item, sold, store, recorded_date FROM sales_only WHERE sold IS NOT NULL AND sold <> ''
