SELECT hour, count(*) AS n_events, avg(delay_min) AS avg_delay_min, avg(severe) AS share_over_5min
FROM {parts/events}
WHERE hour IS NOT NULL
GROUP BY ALL
