SELECT
    events.* EXCLUDE (hour, severe, on_time),
    route_short_name,
    route_long_name,
    route_type,
    coalesce(nullif(route_short_name, ''), route_id) AS route_label,
    severe = 1 AS is_severe,
    on_time = 1 AS is_on_time_or_early
FROM {parts/events} events
LEFT JOIN routes USING (route_id)
