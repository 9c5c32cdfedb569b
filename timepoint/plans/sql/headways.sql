SELECT
    route_id,
    stop_id,
    arrival_sec,
    (arrival_sec - lag(arrival_sec) OVER (PARTITION BY route_id, stop_id ORDER BY arrival_sec)) / 60 AS headway_min
FROM {route_arrivals}
WHERE route_id IS NOT NULL AND stop_id IS NOT NULL AND arrival_sec IS NOT NULL
QUALIFY headway_min IS NOT NULL
