WITH arrivals AS (
    SELECT DISTINCT route_id, direction_id, service_date, trip_id, stop_id, arrival_sec
    FROM {route_arrivals}
    JOIN trips USING (trip_id, route_id)
    JOIN {service_days} USING (service_id)
    WHERE stop_id IS NOT NULL AND arrival_sec IS NOT NULL
),
gaps AS (
    SELECT *, (arrival_sec - lag(arrival_sec) OVER line) / 60 AS gap
    FROM arrivals
    WINDOW line AS (PARTITION BY route_id, direction_id, service_date, stop_id ORDER BY arrival_sec)
)
SELECT
    route_id,
    direction_id,
    service_date,
    count(*) AS n_headways,
    avg(gap) AS avg_headway_min,
    median(gap) AS median_headway_min,
    max(gap) AS max_headway_min
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
