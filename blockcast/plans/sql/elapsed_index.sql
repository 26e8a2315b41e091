WITH {panel}
SELECT series_id, time, hours_from_start,
       CAST(floor((epoch(time) - epoch(TIMESTAMP '2024-02-19 00:00:00')) / 86400) AS BIGINT) AS days_from_start
FROM panel
