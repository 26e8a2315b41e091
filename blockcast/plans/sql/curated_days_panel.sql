WITH {first_lines}, {curated},
chosen AS (SELECT *, epoch(time - min(time) OVER ()) AS seconds FROM curated WHERE time >= '2024-02-26' AND time < '2024-03-04')
SELECT census_id, time AS date, xpop_total AS xpop, CAST(floor(seconds / 3600) AS BIGINT) AS hours_from_start,
       CAST(floor(seconds / 86400) AS BIGINT) AS days_from_start, CAST(hour(time) AS INTEGER) AS hour, CAST(day(time) AS INTEGER) AS day,
       CAST(isodow(time) - 1 AS INTEGER) AS day_of_week, CAST(month(time) AS INTEGER) AS month
FROM chosen
