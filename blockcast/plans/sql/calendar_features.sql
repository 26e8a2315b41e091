SELECT DISTINCT strptime(base_date, '%Y%m%d') + to_hours(time_slot) AS time,
       CAST(hour(strptime(base_date, '%Y%m%d') + to_hours(time_slot)) AS INTEGER) AS hour,
       CAST(day(strptime(base_date, '%Y%m%d') + to_hours(time_slot)) AS INTEGER) AS day,
       CAST(isodow(strptime(base_date, '%Y%m%d') + to_hours(time_slot)) - 1 AS INTEGER) AS day_of_week,
       CAST(month(strptime(base_date, '%Y%m%d') + to_hours(time_slot)) AS INTEGER) AS month
FROM pop_hourly_raw
