SELECT
    service_date,
    route_id,
    count(*) AS n_events,
    avg(delay_min) AS avg_delay_min,
    count(*) FILTER (delay_min > 5) / count(*) AS share_over_5min,
    count(*) FILTER (delay_min <= 0) / count(*) AS share_on_time_or_early
FROM {delay_update_merge}
WHERE service_date IS NOT NULL AND route_id IS NOT NULL
GROUP BY ALL
