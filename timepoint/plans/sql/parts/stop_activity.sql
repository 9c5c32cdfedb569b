SELECT stop_id, stop_name, stop_lat, stop_lon, count(*) AS n_arrivals
FROM stops
JOIN stop_times USING (stop_id)
GROUP BY ALL
