WITH RECURSIVE rides AS (
    SELECT DISTINCT boarding.stop_id AS from_stop, alighting.stop_id AS to_stop
    FROM {parts/trip_stops} boarding
    JOIN {parts/trip_stops} alighting USING (trip_id)
    WHERE alighting.stop_sequence > boarding.stop_sequence
),
reached (stop_id, n_rides) USING KEY (stop_id) AS (
    SELECT stop_id, 0 FROM {parts/hub}
    UNION ALL
    SELECT DISTINCT to_stop, n_rides + 1
    FROM reached
    JOIN rides ON from_stop = stop_id
    WHERE to_stop NOT IN (SELECT stop_id FROM recurring.reached)
)
SELECT * FROM reached
