WITH {meters}
SELECT consumer_id, time, mean, n FROM hourly
