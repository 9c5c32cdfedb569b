SELECT route_id, route_short_name, route_long_name, route_type, n_trips
FROM routes
JOIN (SELECT route_id, count(DISTINCT trip_id) AS n_trips FROM trips GROUP BY ALL) USING (route_id)
