WITH {meters}
SELECT consumer_id, time, power_usage, days_from_start FROM epanel WHERE days_from_start >= 3 AND days_from_start < 10
