SELECT 'route_schedule_kpis' AS table_name, count(*) AS n_rows, coalesce(sum(n_trips), 0)::BIGINT AS total
FROM {route_schedule_kpis}
UNION ALL
SELECT 'stop_activity_kpis', count(*), coalesce(sum(n_arrivals), 0)::BIGINT FROM {stop_activity_kpis}
UNION ALL
SELECT 'delay_kpis_route', count(*), sum(n_delay_events)::BIGINT FROM {delay_kpis_route} HAVING count(*) > 0
