SELECT
    service_date,
    trip_id,
    count(*) OVER (PARTITION BY service_date, trip_id) AS n_live,
    update_id,
    stop_id,
    planned_arrival,
    delay_min
FROM {parts/winning_messages}
JOIN {parts/valid_times} ON text = planned_arrival
WHERE change_type = 'upsert'
QUALIFY row_number() OVER (PARTITION BY service_date, trip_id ORDER BY sec DESC, update_id DESC) = 1
