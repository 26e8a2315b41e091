-- shared: stations once, melted to station-months, and the complete 2013-2023 panel
stations AS (SELECT DISTINCT * FROM traffic_wide),
melted AS (
  SELECT station_no, route, section_name, lanes, address,
         CAST(strptime(substr(col, 3, 6) || '01', '%Y%m%d') AS DATE) AS month, CAST(volume AS DOUBLE) AS volume
  FROM stations UNPIVOT INCLUDE NULLS (volume FOR col IN (COLUMNS('^v_')))
),
tpanel AS (
  SELECT *, CAST((year(month) - 2013) * 12 + month(month) AS INTEGER) AS time_idx FROM melted
  WHERE year(month) BETWEEN 2013 AND 2023
    AND station_no IN (SELECT station_no FROM melted WHERE year(month) BETWEEN 2013 AND 2023
                       GROUP BY station_no HAVING count(volume) = 132)
)
