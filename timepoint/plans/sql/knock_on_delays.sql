WITH runs AS (
    SELECT
        service_date,
        trip_id,
        min(planned_sec) AS start_sec,
        first(delay_min ORDER BY planned_sec, stop_id) AS first_delay,
        last(delay_min ORDER BY planned_sec, stop_id) AS last_delay
    FROM {parts/calls}
    GROUP BY ALL
),
turns AS (
    SELECT *, lag(last_delay) OVER (PARTITION BY service_date, block_id ORDER BY start_sec, trip_id) AS delay_in
    FROM runs
    JOIN trips USING (trip_id)
    WHERE route_id IS NOT NULL AND block_id IS NOT NULL
)
SELECT
    route_id,
    count(*) AS n_turns,
    count(*) FILTER (delay_in > 5) AS n_late_in,
    count(*) FILTER (delay_in > 5 AND first_delay > 5) AS n_carried,
    n_carried / nullif(n_late_in, 0) AS share_carried
FROM turns
WHERE delay_in IS NOT NULL
GROUP BY route_id
