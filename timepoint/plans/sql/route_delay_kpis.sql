SELECT *, CASE WHEN avg_delay_min < 0 THEN 0 ELSE avg_delay_min * n_events END AS impact_score
FROM (
    SELECT
        route_id,
        route_short_name,
        route_long_name,
        count(*) AS n_events,
        avg(delay_min) AS avg_delay_min,
        avg(severe) AS share_over_5min,
        avg(on_time) AS share_on_time_or_early
    FROM {parts/events}
    LEFT JOIN routes USING (route_id)
    WHERE route_id IS NOT NULL
    GROUP BY ALL
)
