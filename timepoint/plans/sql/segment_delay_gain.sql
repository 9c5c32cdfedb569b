WITH passes AS (
    SELECT lag(stop_id) OVER run AS from_stop_id, stop_id AS to_stop_id, delay_min - lag(delay_min) OVER run AS gain
    FROM {parts/calls}
    WINDOW run AS (PARTITION BY service_date, trip_id ORDER BY planned_sec, stop_id)
)
SELECT
    from_stop_id,
    to_stop_id,
    count(*) AS n_passes,
    avg(gain) AS avg_gain_min,
    median(gain) AS median_gain_min,
    sum(greatest(gain, 0))::BIGINT AS added_delay_min
FROM passes
WHERE gain IS NOT NULL
GROUP BY ALL
