WITH months AS (SELECT DISTINCT substr(base_date, 1, 6) AS month FROM pop_hourly_raw),
days AS (
  SELECT month, CAST(unnest(generate_series(CAST(strptime(month || '01', '%Y%m%d') AS DATE),
                                            CAST(last_day(strptime(month || '01', '%Y%m%d')) AS DATE),
                                            INTERVAL 1 DAY)) AS DATE) AS date
  FROM months
),
present AS (SELECT DISTINCT CAST(strptime(base_date, '%Y%m%d') AS DATE) AS date FROM pop_hourly_raw)
SELECT d.date, d.month, p.date IS NOT NULL AS in_data FROM days d LEFT JOIN present p USING (date)
