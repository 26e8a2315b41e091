SELECT p.adm_code AS adm_id, p.block_code AS census_id,
       EXISTS (SELECT 1 FROM block_registry r WHERE r.census_id = p.block_code) AS known_block,
       min(p.line_id) AS first_line
FROM pop_hourly_raw p
WHERE NOT EXISTS (SELECT 1 FROM block_registry r WHERE r.adm_id = p.adm_code AND r.census_id = p.block_code)
GROUP BY p.adm_code, p.block_code
