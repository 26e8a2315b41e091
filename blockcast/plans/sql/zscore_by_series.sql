WITH {traffic},
st AS (SELECT station_no, avg(volume) AS m, stddev_samp(volume) AS sd FROM tpanel WHERE time_idx <= 120 GROUP BY station_no)
SELECT station_no, month, CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (volume - m) / sd END AS z
FROM tpanel LEFT JOIN st USING (station_no)
