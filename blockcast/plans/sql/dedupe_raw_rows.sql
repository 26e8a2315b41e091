SELECT block_code, base_date, time_slot, count(*) AS copies, min(line_id) AS first_line,
       list_sort(list(DISTINCT src_file)) AS files,
       bool_or(regexp_extract(src_file, '(\d{8})', 1) > base_date) AS late,
       count(DISTINCT row(adm_code, total_pop, m_00_09, m_10_14, m_15_19, m_20_24, m_25_29, m_30_34, m_35_39, m_40_44, m_45_49, m_50_54, m_55_59, m_60_64, m_65_69, m_70_up, f_00_09, f_10_14, f_15_19, f_20_24, f_25_29, f_30_34, f_35_39, f_40_44, f_45_49, f_50_54, f_55_59, f_60_64, f_65_69, f_70_up)) = 1 AS same_counts
FROM pop_hourly_raw
GROUP BY block_code, base_date, time_slot
HAVING count(*) > 1
