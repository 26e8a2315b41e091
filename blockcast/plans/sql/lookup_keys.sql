SELECT pop_id, adm_id, census_id, registered_at FROM block_registry r
WHERE EXISTS (SELECT 1 FROM pop_hourly_raw p WHERE p.adm_code = r.adm_id AND p.block_code = r.census_id)
