-- The events with their planned hour, and with flags whose means are the two shares.
SELECT
    *,
    try_cast(regexp_extract(planned_arrival, '^ *([0-9]{1,3}) *(:|$)', 1) AS INT) AS hour,
    coalesce(delay_min > 5, false)::INT AS severe,
    coalesce(delay_min <= 0, false)::INT AS on_time
FROM delays
