SELECT line_id, coalesce(total_pop, 2.0) AS total_pop, coalesce(m_00_09, 2.0) AS m_00_09, coalesce(m_10_14, 2.0) AS m_10_14, coalesce(m_15_19, 2.0) AS m_15_19, coalesce(m_20_24, 2.0) AS m_20_24, coalesce(m_25_29, 2.0) AS m_25_29, coalesce(m_30_34, 2.0) AS m_30_34, coalesce(m_35_39, 2.0) AS m_35_39, coalesce(m_40_44, 2.0) AS m_40_44, coalesce(m_45_49, 2.0) AS m_45_49, coalesce(m_50_54, 2.0) AS m_50_54, coalesce(m_55_59, 2.0) AS m_55_59, coalesce(m_60_64, 2.0) AS m_60_64, coalesce(m_65_69, 2.0) AS m_65_69, coalesce(m_70_up, 2.0) AS m_70_up, coalesce(f_00_09, 2.0) AS f_00_09, coalesce(f_10_14, 2.0) AS f_10_14, coalesce(f_15_19, 2.0) AS f_15_19, coalesce(f_20_24, 2.0) AS f_20_24, coalesce(f_25_29, 2.0) AS f_25_29, coalesce(f_30_34, 2.0) AS f_30_34, coalesce(f_35_39, 2.0) AS f_35_39, coalesce(f_40_44, 2.0) AS f_40_44, coalesce(f_45_49, 2.0) AS f_45_49, coalesce(f_50_54, 2.0) AS f_50_54, coalesce(f_55_59, 2.0) AS f_55_59, coalesce(f_60_64, 2.0) AS f_60_64, coalesce(f_65_69, 2.0) AS f_65_69, coalesce(f_70_up, 2.0) AS f_70_up,
       CAST(CAST(total_pop IS NULL AS INTEGER) + CAST(m_00_09 IS NULL AS INTEGER) + CAST(m_10_14 IS NULL AS INTEGER) + CAST(m_15_19 IS NULL AS INTEGER) + CAST(m_20_24 IS NULL AS INTEGER) + CAST(m_25_29 IS NULL AS INTEGER) + CAST(m_30_34 IS NULL AS INTEGER) + CAST(m_35_39 IS NULL AS INTEGER) + CAST(m_40_44 IS NULL AS INTEGER) + CAST(m_45_49 IS NULL AS INTEGER) + CAST(m_50_54 IS NULL AS INTEGER) + CAST(m_55_59 IS NULL AS INTEGER) + CAST(m_60_64 IS NULL AS INTEGER) + CAST(m_65_69 IS NULL AS INTEGER) + CAST(m_70_up IS NULL AS INTEGER) + CAST(f_00_09 IS NULL AS INTEGER) + CAST(f_10_14 IS NULL AS INTEGER) + CAST(f_15_19 IS NULL AS INTEGER) + CAST(f_20_24 IS NULL AS INTEGER) + CAST(f_25_29 IS NULL AS INTEGER) + CAST(f_30_34 IS NULL AS INTEGER) + CAST(f_35_39 IS NULL AS INTEGER) + CAST(f_40_44 IS NULL AS INTEGER) + CAST(f_45_49 IS NULL AS INTEGER) + CAST(f_50_54 IS NULL AS INTEGER) + CAST(f_55_59 IS NULL AS INTEGER) + CAST(f_60_64 IS NULL AS INTEGER) + CAST(f_65_69 IS NULL AS INTEGER) + CAST(f_70_up IS NULL AS INTEGER) AS INTEGER) AS masked
FROM pop_hourly_raw
