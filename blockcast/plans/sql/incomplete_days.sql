SELECT block_code AS census_id, base_date AS date, count(DISTINCT time_slot) AS hours
FROM pop_hourly_raw GROUP BY block_code, base_date HAVING count(DISTINCT time_slot) <> 24
