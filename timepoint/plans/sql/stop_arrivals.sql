SELECT stop_times.*, stop_name, stop_lat, stop_lon FROM stop_times JOIN stops USING (stop_id)
