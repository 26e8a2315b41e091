WITH {traffic}
SELECT station_no, arg_min(volume, time_idx) AS first_volume, arg_max(volume, time_idx) AS last_volume
FROM tpanel GROUP BY station_no
