SELECT service_date, trip_id, stop_id, sec AS planned_sec, max(delay_min)::BIGINT AS delay_min
FROM delays
JOIN {parts/valid_times} ON text = planned_arrival
WHERE service_date IS NOT NULL AND trip_id IS NOT NULL AND stop_id IS NOT NULL AND delay_min IS NOT NULL
GROUP BY ALL
