SELECT
    'table' AS section,
    unnest(['calendar', 'calendar_dates', 'delays', 'routes', 'stop_times', 'stops', 'trips']) AS item,
    1::DOUBLE AS value
UNION ALL SELECT 'count', 'n_' || metric, value FROM {network_counts}
UNION ALL SELECT 'top_route', route_id, n_trips FROM {busiest_routes} WHERE rank_no <= 10
UNION ALL SELECT 'top_stop', stop_id, n_arrivals FROM {busiest_stops} WHERE rank_no <= 10
UNION ALL SELECT 'delay', replace(metric, 'n_delay_events', 'n_events'), value FROM {delay_summary}
