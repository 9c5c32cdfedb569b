SELECT * FROM {parts/stop_activity} ORDER BY n_arrivals DESC, stop_id LIMIT 5000
