SELECT
    route_id,
    to_timestamp(floor(epoch_sec / 900) * 900) AS window_start,
    count(*) AS n_events,
    avg(delay_min) AS avg_delay_min,
    avg(severe) AS share_over_5min
FROM {parts/events_in_real_time}
GROUP BY ALL
