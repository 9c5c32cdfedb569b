SELECT *
FROM delay_updates
WHERE change_type IN ('upsert', 'delete')
    AND service_date IS NOT NULL AND trip_id IS NOT NULL AND stop_id IS NOT NULL AND planned_arrival IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY service_date, trip_id, stop_id, planned_arrival ORDER BY issued_at DESC, update_id DESC
) = 1
