WITH platforms AS (
    SELECT stops.stop_id, coalesce(parent.stop_id, stops.stop_id) AS station_id, n_arrivals
    FROM stops
    JOIN {parts/stop_activity} USING (stop_id)
    LEFT JOIN stops parent ON parent.stop_id = stops.parent_station
),
stations AS (SELECT station_id, count(*) AS n_stops, sum(n_arrivals)::BIGINT AS n_arrivals FROM platforms GROUP BY ALL)
SELECT
    station_id,
    stop_name AS station_name,
    n_stops,
    stations.n_arrivals,
    count(severe) AS n_delay_events,
    avg(delay_min) AS avg_delay_min,
    avg(severe) AS share_over_5min,
    avg(on_time) AS share_on_time_or_early
FROM stations
JOIN platforms USING (station_id)
LEFT JOIN {parts/events} USING (stop_id)
JOIN stops ON stops.stop_id = station_id
GROUP BY ALL
