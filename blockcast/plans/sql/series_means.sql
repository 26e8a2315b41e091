WITH {first_lines}, {curated}
SELECT census_id AS series_id, count(*) AS rows, avg(xpop_total) AS mean_total,
       avg(xpop_m_0to9 + xpop_m_10to19 + xpop_m_20to29 + xpop_m_30to39 + xpop_m_40to49 + xpop_m_50to59 + xpop_m_60to69 + xpop_m_70over) AS mean_male,
       avg(xpop_f_0to9 + xpop_f_10to19 + xpop_f_20to29 + xpop_f_30to39 + xpop_f_40to49 + xpop_f_50to59 + xpop_f_60to69 + xpop_f_70over) AS mean_female
FROM curated GROUP BY census_id
