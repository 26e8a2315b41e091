WITH {traffic}
SELECT station_no, route, section_name, lanes, address, month, volume FROM melted
