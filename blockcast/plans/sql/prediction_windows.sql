WITH {windows}
SELECT series_id, origin, CAST(len(history) AS INTEGER) AS history_length, history, future
FROM windows WHERE origin = hi - 24
