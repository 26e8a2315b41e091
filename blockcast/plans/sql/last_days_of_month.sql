WITH months AS (SELECT DISTINCT substr(base_date, 1, 6) AS month FROM pop_hourly_raw)
SELECT CAST(unnest(generate_series(CAST(last_day(strptime(month || '01', '%Y%m%d')) AS DATE) - INTERVAL 13 DAY,
                                   CAST(last_day(strptime(month || '01', '%Y%m%d')) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date,
       month
FROM months
