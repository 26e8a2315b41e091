SELECT line_id, strptime(base_date, '%Y%m%d') + to_hours(time_slot) AS time,
       strftime(strptime(base_date, '%Y%m%d') + to_hours(time_slot), '%Y-%m-%d %H:%M:%S') AS time_text
FROM pop_hourly_raw
