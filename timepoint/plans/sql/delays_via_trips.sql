SELECT delays.* REPLACE (scheduled.route_id AS route_id), route_short_name, route_long_name
FROM delays
JOIN {route_trips} scheduled USING (trip_id)
