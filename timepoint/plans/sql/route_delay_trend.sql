WITH daily AS (
    SELECT
        route_id,
        service_date,
        count(*) AS n_events,
        avg(delay_min) AS avg_delay_min,
        avg(severe) AS share_over_5min,
        sum(delay_min) AS minutes,
        count(delay_min) AS n_delays
    FROM {parts/events}
    GROUP BY ALL
)
SELECT
    today.route_id,
    today.service_date,
    today.n_events,
    today.avg_delay_min,
    today.share_over_5min,
    sum(recent.n_events)::BIGINT AS n_events_7d,
    sum(recent.minutes) / sum(recent.n_delays) AS avg_delay_7d,
    today.avg_delay_min - last_week.avg_delay_min AS change_from_last_week
FROM daily today
JOIN daily recent ON recent.route_id = today.route_id AND today.service_date - recent.service_date BETWEEN 0 AND 6
LEFT JOIN daily last_week ON last_week.route_id = today.route_id AND last_week.service_date = today.service_date - 7
GROUP BY ALL
