WITH {first_lines}, {curated},
home AS (
  SELECT p.block_code AS census_id, coalesce(r.adm_id, arg_min(p.adm_code, p.line_id)) AS home_adm_id
  FROM pop_hourly_raw p LEFT JOIN block_registry r ON r.census_id = p.block_code
  GROUP BY p.block_code, r.adm_id
)
SELECT c.census_id, c.adm_id AS adm_code, h.home_adm_id, count(*) AS hours, min(c.time) AS first_time, max(c.time) AS last_time
FROM curated c JOIN home h USING (census_id)
WHERE c.adm_id <> h.home_adm_id
GROUP BY c.census_id, c.adm_id, h.home_adm_id
