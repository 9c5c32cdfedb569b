SELECT route_id, trip_id, delay_min, severe, (service_date - DATE '1970-01-01') * 86400 + sec AS epoch_sec
FROM {parts/events}
JOIN {parts/valid_times} ON text = actual_arrival
WHERE route_id IS NOT NULL AND service_date IS NOT NULL
