WITH reach AS (SELECT route_id, count(DISTINCT stop_id) AS n_stops FROM {route_arrivals} GROUP BY ALL)
SELECT
    route_id,
    coalesce(nullif(routes.route_short_name, ''), route_id) AS route_label,
    coalesce(scored.n_trips, 0) AS n_trips,
    coalesce(reach.n_stops, 0) AS n_stops,
    median_headway_min,
    coalesce(measured.n_events, 0) AS n_events,
    measured.avg_delay_min,
    measured.share_over_5min,
    priority_score
FROM routes
LEFT JOIN reach USING (route_id)
LEFT JOIN {headway_stats} USING (route_id)
LEFT JOIN {route_delay_kpis} measured USING (route_id)
LEFT JOIN {route_priority} scored USING (route_id)
