SELECT line_id, CAST(trunc(coalesce(total_pop, 0.0)) AS BIGINT) AS total_pop, CAST(trunc(coalesce(m_00_09, 0.0)) AS BIGINT) AS m_00_09, CAST(trunc(coalesce(m_10_14, 0.0)) AS BIGINT) AS m_10_14, CAST(trunc(coalesce(m_15_19, 0.0)) AS BIGINT) AS m_15_19, CAST(trunc(coalesce(m_20_24, 0.0)) AS BIGINT) AS m_20_24, CAST(trunc(coalesce(m_25_29, 0.0)) AS BIGINT) AS m_25_29, CAST(trunc(coalesce(m_30_34, 0.0)) AS BIGINT) AS m_30_34, CAST(trunc(coalesce(m_35_39, 0.0)) AS BIGINT) AS m_35_39, CAST(trunc(coalesce(m_40_44, 0.0)) AS BIGINT) AS m_40_44, CAST(trunc(coalesce(m_45_49, 0.0)) AS BIGINT) AS m_45_49, CAST(trunc(coalesce(m_50_54, 0.0)) AS BIGINT) AS m_50_54, CAST(trunc(coalesce(m_55_59, 0.0)) AS BIGINT) AS m_55_59, CAST(trunc(coalesce(m_60_64, 0.0)) AS BIGINT) AS m_60_64, CAST(trunc(coalesce(m_65_69, 0.0)) AS BIGINT) AS m_65_69, CAST(trunc(coalesce(m_70_up, 0.0)) AS BIGINT) AS m_70_up, CAST(trunc(coalesce(f_00_09, 0.0)) AS BIGINT) AS f_00_09, CAST(trunc(coalesce(f_10_14, 0.0)) AS BIGINT) AS f_10_14, CAST(trunc(coalesce(f_15_19, 0.0)) AS BIGINT) AS f_15_19, CAST(trunc(coalesce(f_20_24, 0.0)) AS BIGINT) AS f_20_24, CAST(trunc(coalesce(f_25_29, 0.0)) AS BIGINT) AS f_25_29, CAST(trunc(coalesce(f_30_34, 0.0)) AS BIGINT) AS f_30_34, CAST(trunc(coalesce(f_35_39, 0.0)) AS BIGINT) AS f_35_39, CAST(trunc(coalesce(f_40_44, 0.0)) AS BIGINT) AS f_40_44, CAST(trunc(coalesce(f_45_49, 0.0)) AS BIGINT) AS f_45_49, CAST(trunc(coalesce(f_50_54, 0.0)) AS BIGINT) AS f_50_54, CAST(trunc(coalesce(f_55_59, 0.0)) AS BIGINT) AS f_55_59, CAST(trunc(coalesce(f_60_64, 0.0)) AS BIGINT) AS f_60_64, CAST(trunc(coalesce(f_65_69, 0.0)) AS BIGINT) AS f_65_69, CAST(trunc(coalesce(f_70_up, 0.0)) AS BIGINT) AS f_70_up
FROM pop_hourly_raw
