WITH bd AS (
  SELECT base_date, block_code, count(DISTINCT time_slot) AS hours FROM pop_hourly_raw GROUP BY ALL
)
SELECT r.base_date AS date, count(*) AS lines, count(DISTINCT r.block_code) AS blocks,
       (SELECT count(*) FROM bd WHERE bd.base_date = r.base_date AND bd.hours = 24) AS complete_blocks,
       count(DISTINCT (r.block_code, r.time_slot)) AS block_hours,
       count(*) - count(DISTINCT (r.block_code, r.time_slot)) AS repeated_lines,
       count(*) FILTER (WHERE regexp_extract(r.src_file, '(\d{8})', 1) > r.base_date) AS late_lines,
       count(*) FILTER (WHERE r.total_pop IS NULL) AS masked_totals
FROM pop_hourly_raw r GROUP BY r.base_date
