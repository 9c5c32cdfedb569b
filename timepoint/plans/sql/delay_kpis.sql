SELECT
    count(*) AS n_events,
    avg(delay_min) AS avg_delay_min,
    avg(severe) AS share_over_5min,
    avg(on_time) AS share_on_time_or_early
FROM {parts/events}
