SELECT trips.*, route_short_name, route_long_name, route_type FROM trips JOIN routes USING (route_id)
