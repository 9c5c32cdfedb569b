WITH calls AS (SELECT *, planned_sec + 60 * delay_min AS real_sec FROM {parts/calls} JOIN trips USING (trip_id)),
connections AS (
    SELECT feeder.stop_id, onward.real_sec < feeder.real_sec + 120 AS missed
    FROM calls feeder
    JOIN calls onward USING (service_date, stop_id)
    WHERE onward.route_id <> feeder.route_id AND onward.planned_sec - feeder.planned_sec BETWEEN 120 AND 900
    QUALIFY row_number() OVER (
        PARTITION BY service_date, stop_id, feeder.trip_id, feeder.planned_sec
        ORDER BY onward.planned_sec, onward.trip_id
    ) = 1
)
SELECT
    stop_id,
    count(*) AS n_connections,
    count(*) FILTER (missed) AS n_missed,
    n_missed / n_connections AS share_missed
FROM connections
GROUP BY stop_id
