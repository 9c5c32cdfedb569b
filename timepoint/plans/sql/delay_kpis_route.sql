SELECT
    route_id,
    route_short_name,
    route_long_name,
    count(*) AS n_delay_events,
    avg(delay_min) AS avg_delay_min,
    avg(severe) AS share_over_5min,
    avg(on_time) AS share_on_time_or_early
FROM (SELECT * EXCLUDE (route_id) FROM {parts/events})
JOIN trips USING (trip_id)
JOIN routes USING (route_id)
GROUP BY ALL
