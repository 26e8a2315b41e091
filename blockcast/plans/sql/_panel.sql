-- shared: the population panel (one row per block-hour, masked total as 2)
panel AS (
  SELECT block_code AS series_id,
         strptime(base_date, '%Y%m%d') + to_hours(time_slot) AS time,
         coalesce(total_pop, 2.0) AS y,
         CAST(floor((epoch(strptime(base_date, '%Y%m%d') + to_hours(time_slot)) - epoch(TIMESTAMP '2024-02-19 00:00:00')) / 3600) AS BIGINT) AS hours_from_start,
         adm_code
  FROM first_lines
)
