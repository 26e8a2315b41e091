WITH {meters},
last AS (SELECT consumer_id, max(hours_from_start) AS li, max(time) AS lt FROM epanel GROUP BY consumer_id)
SELECT consumer_id, CAST(s.step AS INTEGER) AS step, lt + to_hours(s.step) AS time, li + s.step AS hours_from_start,
       CAST(floor((li + s.step) / 24) AS BIGINT) AS days_from_start,
       CAST(hour(lt + to_hours(s.step)) AS INTEGER) AS hour, CAST(day(lt + to_hours(s.step)) AS INTEGER) AS day,
       CAST(isodow(lt + to_hours(s.step)) - 1 AS INTEGER) AS day_of_week,
       CAST(month(lt + to_hours(s.step)) AS INTEGER) AS month, CAST(NULL AS DOUBLE) AS power_usage
FROM last, range(1, 25) s(step)
