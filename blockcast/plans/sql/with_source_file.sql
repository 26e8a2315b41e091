SELECT regexp_replace(src_file, '\.csv$', '') AS stem, regexp_extract(src_file, '(\d{8})', 1) AS file_date,
       count(*) AS lines, count(DISTINCT block_code) AS blocks,
       count(*) FILTER (WHERE base_date <> regexp_extract(src_file, '(\d{8})', 1)) AS late_lines,
       min(line_id) AS first_line
FROM pop_hourly_raw GROUP BY src_file
