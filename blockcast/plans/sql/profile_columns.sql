SELECT 'line_id' AS "column", count(*) AS rows, count(*) - count(line_id) AS nulls, count(line_id) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'src_file' AS "column", count(*) AS rows, count(*) - count(src_file) AS nulls, count(src_file) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'base_date' AS "column", count(*) AS rows, count(*) - count(base_date) AS nulls, count(base_date) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'time_slot' AS "column", count(*) AS rows, count(*) - count(time_slot) AS nulls, count(time_slot) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'adm_code' AS "column", count(*) AS rows, count(*) - count(adm_code) AS nulls, count(adm_code) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'block_code' AS "column", count(*) AS rows, count(*) - count(block_code) AS nulls, count(block_code) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'total_pop' AS "column", count(*) AS rows, count(*) - count(total_pop) AS nulls, count(total_pop) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_00_09' AS "column", count(*) AS rows, count(*) - count(m_00_09) AS nulls, count(m_00_09) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_10_14' AS "column", count(*) AS rows, count(*) - count(m_10_14) AS nulls, count(m_10_14) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_15_19' AS "column", count(*) AS rows, count(*) - count(m_15_19) AS nulls, count(m_15_19) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_20_24' AS "column", count(*) AS rows, count(*) - count(m_20_24) AS nulls, count(m_20_24) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_25_29' AS "column", count(*) AS rows, count(*) - count(m_25_29) AS nulls, count(m_25_29) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_30_34' AS "column", count(*) AS rows, count(*) - count(m_30_34) AS nulls, count(m_30_34) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_35_39' AS "column", count(*) AS rows, count(*) - count(m_35_39) AS nulls, count(m_35_39) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_40_44' AS "column", count(*) AS rows, count(*) - count(m_40_44) AS nulls, count(m_40_44) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_45_49' AS "column", count(*) AS rows, count(*) - count(m_45_49) AS nulls, count(m_45_49) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_50_54' AS "column", count(*) AS rows, count(*) - count(m_50_54) AS nulls, count(m_50_54) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_55_59' AS "column", count(*) AS rows, count(*) - count(m_55_59) AS nulls, count(m_55_59) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_60_64' AS "column", count(*) AS rows, count(*) - count(m_60_64) AS nulls, count(m_60_64) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_65_69' AS "column", count(*) AS rows, count(*) - count(m_65_69) AS nulls, count(m_65_69) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'm_70_up' AS "column", count(*) AS rows, count(*) - count(m_70_up) AS nulls, count(m_70_up) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_00_09' AS "column", count(*) AS rows, count(*) - count(f_00_09) AS nulls, count(f_00_09) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_10_14' AS "column", count(*) AS rows, count(*) - count(f_10_14) AS nulls, count(f_10_14) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_15_19' AS "column", count(*) AS rows, count(*) - count(f_15_19) AS nulls, count(f_15_19) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_20_24' AS "column", count(*) AS rows, count(*) - count(f_20_24) AS nulls, count(f_20_24) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_25_29' AS "column", count(*) AS rows, count(*) - count(f_25_29) AS nulls, count(f_25_29) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_30_34' AS "column", count(*) AS rows, count(*) - count(f_30_34) AS nulls, count(f_30_34) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_35_39' AS "column", count(*) AS rows, count(*) - count(f_35_39) AS nulls, count(f_35_39) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_40_44' AS "column", count(*) AS rows, count(*) - count(f_40_44) AS nulls, count(f_40_44) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_45_49' AS "column", count(*) AS rows, count(*) - count(f_45_49) AS nulls, count(f_45_49) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_50_54' AS "column", count(*) AS rows, count(*) - count(f_50_54) AS nulls, count(f_50_54) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_55_59' AS "column", count(*) AS rows, count(*) - count(f_55_59) AS nulls, count(f_55_59) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_60_64' AS "column", count(*) AS rows, count(*) - count(f_60_64) AS nulls, count(f_60_64) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_65_69' AS "column", count(*) AS rows, count(*) - count(f_65_69) AS nulls, count(f_65_69) AS non_nulls FROM pop_hourly_raw
UNION ALL
SELECT 'f_70_up' AS "column", count(*) AS rows, count(*) - count(f_70_up) AS nulls, count(f_70_up) AS non_nulls FROM pop_hourly_raw
