WITH {panel}, {eligible}
SELECT y AS xpop, series_id AS census_id, hours_from_start,
       CAST(floor((epoch(time) - epoch(TIMESTAMP '2024-02-19 00:00:00')) / 86400) AS BIGINT) AS days_from_start,
       time AS date, CAST(hour(time) AS INTEGER) AS hour, CAST(day(time) AS INTEGER) AS day,
       CAST(isodow(time) - 1 AS INTEGER) AS day_of_week, CAST(month(time) AS INTEGER) AS month
FROM panel WHERE series_id IN (SELECT census_id FROM eligible)
