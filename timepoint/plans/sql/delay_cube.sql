SELECT
    grouping(route_type, weekday, hour)::INT AS level,
    route_type,
    weekday,
    hour,
    count(*) AS n_events,
    avg(delay_min) AS avg_delay_min,
    avg(severe) AS share_over_5min,
    avg(on_time) AS share_on_time_or_early
FROM (SELECT *, isodow(service_date)::INT AS weekday FROM {parts/events})
LEFT JOIN routes USING (route_id)
GROUP BY CUBE (route_type, weekday, hour)
HAVING count(*) > 0
