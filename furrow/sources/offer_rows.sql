SELECT sheet_file, sheet_row, week,
       CASE WHEN week IS NULL THEN NULL WHEN length(CAST(week AS VARCHAR)) < 2 THEN lpad(CAST(week AS VARCHAR), 2, '0') ELSE CAST(week AS VARCHAR) END AS season_week,
       farm, item, unit, av_min, av_max, case_size, case_price, cost, notes, archive_date,
       CAST(NULL AS DATE) AS date, CAST(NULL AS DOUBLE) AS order_qty
FROM (SELECT sheet_file, sheet_row, (CASE WHEN (CASE WHEN regexp_matches(nullif(trim(c01, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(nullif(trim(c01, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(nullif(trim(c01, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(nullif(trim(c01, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS DOUBLE) END)) AND abs((CASE WHEN regexp_matches(nullif(trim(c01, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(nullif(trim(c01, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS DOUBLE) END)) <= 2147483647 THEN CAST((CASE WHEN regexp_matches(nullif(trim(c01, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(nullif(trim(c01, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS DOUBLE) END) AS INTEGER) END) AS week, nullif(trim(c02, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS farm, nullif(trim(c03, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS item,
       nullif(trim(c04, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS unit, (CASE WHEN regexp_matches(nullif(trim(c05, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(nullif(trim(c05, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS DOUBLE) END) AS av_min, (CASE WHEN regexp_matches(nullif(trim(c06, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(nullif(trim(c06, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS DOUBLE) END) AS av_max, (CASE WHEN regexp_matches(nullif(trim(c07, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(nullif(trim(c07, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS DOUBLE) END) AS case_size,
       (CASE WHEN regexp_matches(nullif(trim(c08, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(nullif(trim(c08, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS DOUBLE) END) AS case_price, (CASE WHEN regexp_matches(nullif(trim(c09, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(nullif(trim(c09, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS DOUBLE) END) AS cost, nullif(trim(c10, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS notes, (CASE WHEN regexp_matches(nullif(trim(c11, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(nullif(trim(c11, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS DATE) END) AS archive_date FROM offer_sheet_export WHERE sheet_row > 2) t
