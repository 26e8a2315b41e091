-- shared: curated block-hours (first line per block-hour, masked counts as 2, merged bands)
curated AS (
  SELECT strptime(base_date, '%Y%m%d') + to_hours(time_slot) AS time, adm_code AS adm_id, block_code AS census_id,
         coalesce(total_pop, 2.0) AS xpop_total,
         round(coalesce(m_00_09, 2.0), 4) AS xpop_m_0to9,
         round(coalesce(m_10_14, 2.0) + coalesce(m_15_19, 2.0), 4) AS xpop_m_10to19,
         round(coalesce(m_20_24, 2.0) + coalesce(m_25_29, 2.0), 4) AS xpop_m_20to29,
         round(coalesce(m_30_34, 2.0) + coalesce(m_35_39, 2.0), 4) AS xpop_m_30to39,
         round(coalesce(m_40_44, 2.0) + coalesce(m_45_49, 2.0), 4) AS xpop_m_40to49,
         round(coalesce(m_50_54, 2.0) + coalesce(m_55_59, 2.0), 4) AS xpop_m_50to59,
         round(coalesce(m_60_64, 2.0) + coalesce(m_65_69, 2.0), 4) AS xpop_m_60to69,
         round(coalesce(m_70_up, 2.0), 4) AS xpop_m_70over,
         round(coalesce(f_00_09, 2.0), 4) AS xpop_f_0to9,
         round(coalesce(f_10_14, 2.0) + coalesce(f_15_19, 2.0), 4) AS xpop_f_10to19,
         round(coalesce(f_20_24, 2.0) + coalesce(f_25_29, 2.0), 4) AS xpop_f_20to29,
         round(coalesce(f_30_34, 2.0) + coalesce(f_35_39, 2.0), 4) AS xpop_f_30to39,
         round(coalesce(f_40_44, 2.0) + coalesce(f_45_49, 2.0), 4) AS xpop_f_40to49,
         round(coalesce(f_50_54, 2.0) + coalesce(f_55_59, 2.0), 4) AS xpop_f_50to59,
         round(coalesce(f_60_64, 2.0) + coalesce(f_65_69, 2.0), 4) AS xpop_f_60to69,
         round(coalesce(f_70_up, 2.0), 4) AS xpop_f_70over
  FROM first_lines
)
