SELECT block_code AS census_id, count(DISTINCT base_date) AS days
FROM pop_hourly_raw GROUP BY block_code HAVING bool_or(base_date = '20240219')
