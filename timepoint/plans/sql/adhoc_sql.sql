SELECT route_type, count(*) AS n_events, count(DISTINCT trip_id) AS n_trips, sum(delay_min)::BIGINT AS total_delay_min
FROM (SELECT trip_id, delay_min FROM delays WHERE delay_min > 5)
JOIN trips USING (trip_id)
JOIN routes USING (route_id)
GROUP BY ALL
