SELECT DISTINCT trip_id, stop_sequence, stop_id
FROM stop_times
WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
