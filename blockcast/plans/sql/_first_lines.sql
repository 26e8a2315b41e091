-- shared: the first line (smallest line_id) of every block-hour
first_lines AS (
  SELECT * FROM pop_hourly_raw
  QUALIFY row_number() OVER (PARTITION BY block_code, base_date, time_slot ORDER BY line_id) = 1
)
