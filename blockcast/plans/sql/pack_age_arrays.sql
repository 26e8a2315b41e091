SELECT line_id,
       [round(coalesce(m_00_09, 2.0), 4), round(coalesce(m_10_14, 2.0) + coalesce(m_15_19, 2.0), 4), round(coalesce(m_20_24, 2.0) + coalesce(m_25_29, 2.0), 4), round(coalesce(m_30_34, 2.0) + coalesce(m_35_39, 2.0), 4), round(coalesce(m_40_44, 2.0) + coalesce(m_45_49, 2.0), 4), round(coalesce(m_50_54, 2.0) + coalesce(m_55_59, 2.0), 4), round(coalesce(m_60_64, 2.0) + coalesce(m_65_69, 2.0), 4), round(coalesce(m_70_up, 2.0), 4)] AS pop_m,
       [round(coalesce(f_00_09, 2.0), 4), round(coalesce(f_10_14, 2.0) + coalesce(f_15_19, 2.0), 4), round(coalesce(f_20_24, 2.0) + coalesce(f_25_29, 2.0), 4), round(coalesce(f_30_34, 2.0) + coalesce(f_35_39, 2.0), 4), round(coalesce(f_40_44, 2.0) + coalesce(f_45_49, 2.0), 4), round(coalesce(f_50_54, 2.0) + coalesce(f_55_59, 2.0), 4), round(coalesce(f_60_64, 2.0) + coalesce(f_65_69, 2.0), 4), round(coalesce(f_70_up, 2.0), 4)] AS pop_f
FROM pop_hourly_raw
