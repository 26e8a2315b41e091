WITH {traffic}
SELECT station_no, month,
       CAST((year(month) - (SELECT min(year(month)) FROM melted WHERE volume IS NOT NULL)) * 12 + month(month) AS INTEGER) AS time_idx
FROM melted WHERE volume IS NOT NULL
