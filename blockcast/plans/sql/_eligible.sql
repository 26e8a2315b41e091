-- shared: blocks present on 2024-02-19 with 24 distinct hours on every day they appear
eligible AS (
  SELECT block_code AS census_id FROM (
    SELECT block_code, base_date, count(DISTINCT time_slot) AS h FROM pop_hourly_raw GROUP BY ALL
  ) GROUP BY block_code
  HAVING bool_and(h = 24) AND bool_or(base_date = '20240219')
)
