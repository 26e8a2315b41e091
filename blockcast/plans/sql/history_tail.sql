WITH {meters}
SELECT consumer_id, time, power_usage, hours_from_start,
       hours_from_start = (SELECT max(hours_from_start) FROM epanel) AS at_end
FROM epanel WHERE hours_from_start > (SELECT max(hours_from_start) FROM epanel) - 168
