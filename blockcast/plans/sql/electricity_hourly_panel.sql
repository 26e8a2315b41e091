WITH {meters}
SELECT consumer_id, time, power_usage, hours_from_start, days_from_start,
       CAST(hour(time) AS INTEGER) AS hour, CAST(day(time) AS INTEGER) AS day,
       CAST(isodow(time) - 1 AS INTEGER) AS day_of_week, CAST(month(time) AS INTEGER) AS month
FROM epanel
