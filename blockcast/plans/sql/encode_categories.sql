WITH {eligible},
codes AS (SELECT census_id, CAST(row_number() OVER (ORDER BY census_id) AS INTEGER) AS code FROM eligible)
SELECT b.census_id, coalesce(c.code, 0) AS code
FROM (SELECT DISTINCT block_code AS census_id FROM pop_hourly_raw) b LEFT JOIN codes c USING (census_id)
