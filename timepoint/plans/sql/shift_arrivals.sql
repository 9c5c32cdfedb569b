WITH times AS {parts/valid_times},
shifted AS (
    SELECT
        delays.*,
        actual.sec AS actual_sec,
        planned.sec + 60::BIGINT * delay_min AS moved,
        if(moved < 0, 0, moved) AS s
    FROM delays
    LEFT JOIN times planned ON planned.text = planned_arrival
    LEFT JOIN times actual ON actual.text = actual_arrival
)
SELECT
    service_date,
    trip_id,
    stop_id,
    planned_arrival,
    actual_arrival,
    delay_min,
    printf('%02d:%02d:%02d', s // 3600, s // 60 % 60, s % 60) AS shifted_arrival,
    s = actual_sec AS matches_actual
FROM shifted
