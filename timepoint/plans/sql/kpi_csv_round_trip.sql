SELECT * REPLACE (nullif(stop_id, '') AS stop_id, nullif(stop_name, '') AS stop_name) FROM {parts/stop_activity}
