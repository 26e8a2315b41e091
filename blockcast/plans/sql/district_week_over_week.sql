WITH {first_lines}, {curated}
SELECT now.adm_id, now.time, count(*) AS blocks, sum(now.xpop_total) AS total, sum(ago.xpop_total) AS week_before,
       sum(now.xpop_total) / nullif(sum(ago.xpop_total), 0) AS ratio
FROM curated now JOIN curated ago ON ago.census_id = now.census_id AND ago.time = now.time - INTERVAL 168 HOURS
GROUP BY now.adm_id, now.time
