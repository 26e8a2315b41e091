WITH {first_lines}, {curated}
SELECT census_id, time AS pop_time, xpop_total AS pop_total, xpop_m_0to9 AS pop_m_0to9, xpop_m_10to19 AS pop_m_10to19, xpop_m_20to29 AS pop_m_20to29, xpop_m_30to39 AS pop_m_30to39, xpop_m_40to49 AS pop_m_40to49, xpop_m_50to59 AS pop_m_50to59, xpop_m_60to69 AS pop_m_60to69, xpop_m_70over AS pop_m_over70, xpop_f_0to9 AS pop_f_0to9, xpop_f_10to19 AS pop_f_10to19, xpop_f_20to29 AS pop_f_20to29, xpop_f_30to39 AS pop_f_30to39, xpop_f_40to49 AS pop_f_40to49, xpop_f_50to59 AS pop_f_50to59, xpop_f_60to69 AS pop_f_60to69, xpop_f_70over AS pop_f_over70
FROM curated
