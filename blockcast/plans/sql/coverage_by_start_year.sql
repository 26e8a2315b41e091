WITH {traffic},
gaps AS (SELECT station_no, max(CASE WHEN volume IS NULL THEN year(month) END) AS gap_year
         FROM melted WHERE year(month) <= 2023 GROUP BY station_no)
SELECT CAST(y AS INTEGER) AS start_year, count(g.station_no) AS stations
FROM range(2007, 2024) t(y) LEFT JOIN gaps g ON coalesce(g.gap_year, 0) < t.y
GROUP BY y
