WITH times AS {parts/valid_times},
scheduled AS (SELECT DISTINCT trip_id, stop_id, sec FROM stop_times JOIN times ON text = arrival_time)
SELECT
    service_date,
    count(*) AS n_events,
    count(*) - count(DISTINCT event) AS n_repeats,
    count(*) FILTER (delay_min IS NULL) AS n_no_delay,
    count(*) FILTER (trips.trip_id IS NULL) AS n_unknown_trip,
    count(*) FILTER (routes.route_id IS NULL) AS n_unknown_route,
    count(*) FILTER (trips.route_id <> event.route_id) AS n_route_mismatch,
    count(*) FILTER (scheduled.sec IS NULL) AS n_unscheduled,
    count(planned.sec + delay_min) FILTER (actual.sec <> greatest(planned.sec + 60::BIGINT * delay_min, 0))
        AS n_time_mismatch
FROM delays event
LEFT JOIN times planned ON planned.text = planned_arrival
LEFT JOIN times actual ON actual.text = actual_arrival
LEFT JOIN trips ON trips.trip_id = event.trip_id
LEFT JOIN routes ON routes.route_id = event.route_id
LEFT JOIN scheduled
    ON scheduled.trip_id = event.trip_id AND scheduled.stop_id = event.stop_id AND scheduled.sec = planned.sec
GROUP BY ALL
