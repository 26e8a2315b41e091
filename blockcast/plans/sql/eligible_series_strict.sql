WITH days AS (
  SELECT strftime(d, '%Y%m%d') AS base_date
  FROM unnest(generate_series(TIMESTAMP '2024-02-19', TIMESTAMP '2024-03-03', INTERVAL 1 DAY)) t(d)
),
full_days AS (
  SELECT block_code, base_date FROM pop_hourly_raw WHERE base_date IN (SELECT base_date FROM days)
  GROUP BY ALL HAVING count(DISTINCT time_slot) = 24
)
SELECT block_code AS census_id FROM full_days GROUP BY block_code
HAVING count(*) = (SELECT count(*) FROM days)
