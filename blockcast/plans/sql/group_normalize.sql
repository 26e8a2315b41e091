WITH {traffic}
SELECT station_no, avg(volume) AS center,
       CASE WHEN stddev_samp(volume) IS NULL OR stddev_samp(volume) = 0 THEN 1.0 ELSE stddev_samp(volume) END AS scale
FROM tpanel WHERE time_idx <= 120 GROUP BY station_no
