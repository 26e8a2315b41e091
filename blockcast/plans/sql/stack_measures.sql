WITH {first_lines}, {curated}
SELECT census_id, time, 0 AS xpop_id, xpop_total AS xpop FROM curated
UNION ALL SELECT census_id, time, 1, xpop_m_0to9 + xpop_m_10to19 + xpop_m_20to29 + xpop_m_30to39 + xpop_m_40to49 + xpop_m_50to59 + xpop_m_60to69 + xpop_m_70over FROM curated
UNION ALL SELECT census_id, time, 2, xpop_f_0to9 + xpop_f_10to19 + xpop_f_20to29 + xpop_f_30to39 + xpop_f_40to49 + xpop_f_50to59 + xpop_f_60to69 + xpop_f_70over FROM curated
