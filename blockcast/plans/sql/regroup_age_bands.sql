SELECT line_id,
       round(coalesce(m_00_09, 2.0) + coalesce(m_10_14, 2.0) + coalesce(m_15_19, 2.0), 4) AS m_young,
       round(coalesce(m_20_24, 2.0) + coalesce(m_25_29, 2.0) + coalesce(m_30_34, 2.0) + coalesce(m_35_39, 2.0) + coalesce(m_40_44, 2.0), 4) AS m_adult,
       round(coalesce(m_45_49, 2.0) + coalesce(m_50_54, 2.0) + coalesce(m_55_59, 2.0) + coalesce(m_60_64, 2.0), 4) AS m_middle,
       round(coalesce(m_65_69, 2.0) + coalesce(m_70_up, 2.0), 4) AS m_senior,
       round(coalesce(f_00_09, 2.0) + coalesce(f_10_14, 2.0) + coalesce(f_15_19, 2.0), 4) AS f_young,
       round(coalesce(f_20_24, 2.0) + coalesce(f_25_29, 2.0) + coalesce(f_30_34, 2.0) + coalesce(f_35_39, 2.0) + coalesce(f_40_44, 2.0), 4) AS f_adult,
       round(coalesce(f_45_49, 2.0) + coalesce(f_50_54, 2.0) + coalesce(f_55_59, 2.0) + coalesce(f_60_64, 2.0), 4) AS f_middle,
       round(coalesce(f_65_69, 2.0) + coalesce(f_70_up, 2.0), 4) AS f_senior
FROM pop_hourly_raw
