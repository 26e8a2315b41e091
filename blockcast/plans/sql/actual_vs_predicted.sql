WITH forecasts AS ({seasonal_forecast}),
scored AS (SELECT *, TIMESTAMP '2024-02-19' + to_hours(time_idx) AS time FROM forecasts WHERE quantile = 0.5 AND actual IS NOT NULL),
long AS (
  SELECT 'hour' AS variable, hour(time) AS part, actual, value FROM scored
  UNION ALL SELECT 'day_of_week', isodow(time) - 1, actual, value FROM scored
)
SELECT variable, CAST(part AS INTEGER) AS value, count(*) AS n, avg(actual) AS mean_actual, avg(value) AS mean_predicted
FROM long GROUP BY variable, part
