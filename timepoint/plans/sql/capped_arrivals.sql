SELECT * EXCLUDE (stop_sequence)
FROM {route_arrivals}
ORDER BY trip_id, arrival_sec NULLS LAST, stop_id NULLS LAST, arrival_time NULLS LAST
LIMIT 100000
