WITH scheduled AS (
    SELECT trip_id, stop_id, sec AS planned_sec, min(stop_sequence) AS stop_sequence
    FROM stop_times
    JOIN {parts/valid_times} ON text = arrival_time
    WHERE stop_id IS NOT NULL AND stop_sequence IS NOT NULL
    GROUP BY ALL
), carried AS (
    SELECT *, last_value(delay_min IGNORE NULLS) OVER along_run AS latest
    FROM scheduled
    JOIN trips USING (trip_id)
    JOIN {service_days} USING (service_id)
    LEFT JOIN {parts/calls} USING (service_date, trip_id, stop_id, planned_sec)
    WHERE service_date IN (SELECT service_date FROM delays)
    WINDOW along_run AS (PARTITION BY service_date, trip_id ORDER BY stop_sequence, planned_sec, stop_id)
)
SELECT
    service_date, trip_id, stop_id, planned_sec, route_id, stop_sequence,
    coalesce(latest, 0) AS delay_min,
    CASE WHEN delay_min IS NOT NULL THEN 'reported' WHEN latest IS NOT NULL THEN 'carried' ELSE 'assumed' END AS source,
    planned_sec + 60 * coalesce(latest, 0) AS real_sec
FROM carried
