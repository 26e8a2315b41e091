WITH {meters},
cut AS (SELECT max(hours_from_start) - 24 AS cutoff FROM epanel),
last AS (SELECT consumer_id, arg_max(power_usage, hours_from_start) AS last FROM epanel, cut
         WHERE hours_from_start <= cutoff GROUP BY consumer_id)
SELECT e.consumer_id, count(*) AS n, avg(abs(e.power_usage - l.last)) AS mae
FROM epanel e JOIN last l USING (consumer_id), cut WHERE e.hours_from_start > cutoff GROUP BY e.consumer_id
