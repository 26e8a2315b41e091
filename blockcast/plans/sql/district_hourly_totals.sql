WITH {first_lines}, {curated}
SELECT adm_id, time, count(*) AS blocks, sum(xpop_total) AS total,
       sum(xpop_m_0to9 + xpop_m_10to19 + xpop_m_20to29 + xpop_m_30to39 + xpop_m_40to49 + xpop_m_50to59 + xpop_m_60to69 + xpop_m_70over) AS male,
       sum(xpop_f_0to9 + xpop_f_10to19 + xpop_f_20to29 + xpop_f_30to39 + xpop_f_40to49 + xpop_f_50to59 + xpop_f_60to69 + xpop_f_70over) AS female
FROM curated GROUP BY adm_id, time
