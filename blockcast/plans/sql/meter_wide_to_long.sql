SELECT line_id, CAST(sheet_id AS VARCHAR) || ':' || meter AS consumer_id,
       strptime(stamp_text, '%Y-%m-%d %H:%M:%S') AS stamp, TRY_CAST(replace(trim(text), ',', '.') AS DOUBLE) AS reading
FROM meter_sheets UNPIVOT INCLUDE NULLS (text FOR meter IN (COLUMNS('^mt_')))
