SELECT
    route_id,
    count(*) AS n_headways,
    avg(headway_min) AS avg_headway_min,
    median(headway_min) AS median_headway_min,
    min(headway_min) AS min_headway_min,
    max(headway_min) AS max_headway_min
FROM {headways}
GROUP BY ALL
