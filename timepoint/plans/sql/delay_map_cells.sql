SELECT
    floor(stop_lat * 100)::INT AS cell_lat,
    floor(stop_lon * 100)::INT AS cell_lon,
    count(DISTINCT stop_id) AS n_stops,
    count(*) AS n_events,
    avg(delay_min) AS avg_delay_min,
    avg(severe) AS share_over_5min,
    avg(on_time) AS share_on_time_or_early
FROM {parts/events}
JOIN stops USING (stop_id)
WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat <> 0 OR stop_lon <> 0)
GROUP BY ALL
