WITH {first_lines}, {curated}
SELECT c.census_id, c.adm_id, c.time, r.pop_id
FROM curated c LEFT JOIN block_registry r ON r.adm_id = c.adm_id AND r.census_id = c.census_id
