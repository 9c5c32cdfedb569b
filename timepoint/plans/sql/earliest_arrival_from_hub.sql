WITH RECURSIVE times AS {parts/valid_times},
running AS (
    SELECT stop_times.*
    FROM stop_times
    JOIN trips USING (trip_id)
    JOIN {service_days} USING (service_id)
    WHERE service_date = DATE '2025-11-03' AND stop_id IS NOT NULL
),
rides AS (
    SELECT boarding.stop_id AS from_stop, departure.sec AS departs, alighting.stop_id AS to_stop, arrival.sec AS arrives
    FROM running boarding
    JOIN running alighting USING (trip_id)
    JOIN times departure ON departure.text = boarding.departure_time
    JOIN times arrival ON arrival.text = alighting.arrival_time
    WHERE alighting.stop_sequence > boarding.stop_sequence AND arrival.sec >= departure.sec
),
reached (stop_id, arrival_sec) USING KEY (stop_id) AS (
    SELECT stop_id, 28800::BIGINT FROM {parts/hub}
    UNION ALL
    SELECT to_stop, min(arrives)
    FROM reached
    JOIN rides ON from_stop = reached.stop_id AND departs >= reached.arrival_sec
    LEFT JOIN recurring.reached best ON best.stop_id = to_stop
    WHERE best.arrival_sec IS NULL OR arrives < best.arrival_sec
    GROUP BY to_stop
)
SELECT * FROM reached
