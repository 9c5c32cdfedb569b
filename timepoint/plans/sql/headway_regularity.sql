WITH pairs AS (
    SELECT
        route_id,
        planned_sec - lag(planned_sec) OVER line AS planned_gap,
        planned_gap + 60 * (delay_min - lag(delay_min) OVER line) AS observed_gap
    FROM {parts/calls}
    JOIN trips USING (trip_id)
    WHERE route_id IS NOT NULL
    WINDOW line AS (PARTITION BY service_date, route_id, direction_id, stop_id ORDER BY planned_sec, trip_id)
)
SELECT
    route_id,
    count(*) AS n_pairs,
    avg(planned_gap / 60) AS avg_planned_gap_min,
    avg(abs(observed_gap - planned_gap) / 60) AS avg_gap_error_min,
    avg((observed_gap < planned_gap / 4)::INT) AS share_bunched
FROM pairs
WHERE planned_gap > 0 AND planned_gap <= 1800
GROUP BY ALL
