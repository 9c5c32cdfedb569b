WITH timed AS (SELECT * FROM stop_times LEFT JOIN {parts/valid_times} ON text = arrival_time),
checked (check_name, fails) AS (
    SELECT 'route_without_trips', NOT EXISTS (FROM trips WHERE trips.route_id = routes.route_id) FROM routes
    UNION ALL
    SELECT 'trip_unknown_route', NOT EXISTS (FROM routes WHERE trips.route_id = routes.route_id) FROM trips
    UNION ALL
    SELECT
        'trip_unknown_service',
        NOT EXISTS (FROM calendar c WHERE c.service_id = trips.service_id)
            AND NOT EXISTS (FROM calendar_dates c WHERE c.service_id = trips.service_id)
    FROM trips
    UNION ALL
    SELECT 'trip_without_stop_times', NOT EXISTS (FROM timed WHERE timed.trip_id = trips.trip_id) FROM trips
    UNION ALL
    SELECT 'stop_unserved', NOT EXISTS (FROM timed WHERE timed.stop_id = stops.stop_id) FROM stops
    UNION ALL
    SELECT 'arrival_unknown_trip', NOT EXISTS (FROM trips WHERE timed.trip_id = trips.trip_id) FROM timed
    UNION ALL
    SELECT 'arrival_unknown_stop', NOT EXISTS (FROM stops WHERE timed.stop_id = stops.stop_id) FROM timed
    UNION ALL
    SELECT 'arrival_bad_time', sec IS NULL FROM timed
    UNION ALL
    SELECT
        'arrival_repeated_sequence',
        trip_id IS NOT NULL AND stop_sequence IS NOT NULL
            AND row_number() OVER (PARTITION BY trip_id, stop_sequence) > 1
    FROM timed
    UNION ALL
    SELECT
        'arrival_runs_backwards',
        EXISTS (FROM timed a WHERE a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence AND a.sec > b.sec)
    FROM timed b
)
SELECT check_name, count(*) FILTER (fails) AS n_rows, count(fails) AS n_checked
FROM unnest([
    'route_without_trips', 'trip_unknown_route', 'trip_unknown_service', 'trip_without_stop_times', 'stop_unserved',
    'arrival_unknown_trip', 'arrival_unknown_stop', 'arrival_bad_time', 'arrival_repeated_sequence',
    'arrival_runs_backwards'
]) checks (check_name)
LEFT JOIN checked USING (check_name)
GROUP BY ALL
