WITH {first_lines}, {curated},
long AS (SELECT adm_id, 'm' AS sex, '0to9' AS band, xpop_m_0to9 AS v FROM curated UNION ALL SELECT adm_id, 'm' AS sex, '10to19' AS band, xpop_m_10to19 AS v FROM curated UNION ALL SELECT adm_id, 'm' AS sex, '20to29' AS band, xpop_m_20to29 AS v FROM curated UNION ALL SELECT adm_id, 'm' AS sex, '30to39' AS band, xpop_m_30to39 AS v FROM curated UNION ALL SELECT adm_id, 'm' AS sex, '40to49' AS band, xpop_m_40to49 AS v FROM curated UNION ALL SELECT adm_id, 'm' AS sex, '50to59' AS band, xpop_m_50to59 AS v FROM curated UNION ALL SELECT adm_id, 'm' AS sex, '60to69' AS band, xpop_m_60to69 AS v FROM curated UNION ALL SELECT adm_id, 'm' AS sex, '70over' AS band, xpop_m_70over AS v FROM curated UNION ALL SELECT adm_id, 'f' AS sex, '0to9' AS band, xpop_f_0to9 AS v FROM curated UNION ALL SELECT adm_id, 'f' AS sex, '10to19' AS band, xpop_f_10to19 AS v FROM curated UNION ALL SELECT adm_id, 'f' AS sex, '20to29' AS band, xpop_f_20to29 AS v FROM curated UNION ALL SELECT adm_id, 'f' AS sex, '30to39' AS band, xpop_f_30to39 AS v FROM curated UNION ALL SELECT adm_id, 'f' AS sex, '40to49' AS band, xpop_f_40to49 AS v FROM curated UNION ALL SELECT adm_id, 'f' AS sex, '50to59' AS band, xpop_f_50to59 AS v FROM curated UNION ALL SELECT adm_id, 'f' AS sex, '60to69' AS band, xpop_f_60to69 AS v FROM curated UNION ALL SELECT adm_id, 'f' AS sex, '70over' AS band, xpop_f_70over AS v FROM curated),
sums AS (SELECT adm_id, sex, band, sum(v) AS people FROM long GROUP BY ALL)
SELECT adm_id, sex, band, people, people / sum(people) OVER (PARTITION BY adm_id) AS share FROM sums
