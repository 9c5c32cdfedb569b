SELECT trip_id, route_id, stop_id, stop_sequence, arrival_time, sec AS arrival_sec
FROM stop_times
JOIN trips USING (trip_id)
LEFT JOIN {parts/valid_times} ON text = arrival_time
