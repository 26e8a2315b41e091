WITH {meters}
SELECT consumer_id, time, power_usage FROM trimmed
