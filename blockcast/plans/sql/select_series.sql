WITH {panel}
SELECT series_id, time, y FROM panel
WHERE series_id IN (SELECT census_id FROM block_registry WHERE adm_id = '11017595')
