WITH {traffic}
SELECT station_no, month, volume, time_idx, route, section_name, lanes, address FROM tpanel
