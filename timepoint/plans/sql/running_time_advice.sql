WITH passes AS (
    SELECT
        route_id, stop_id AS from_stop_id, lead(stop_id) OVER run AS to_stop_id, planned_sec // 3600 AS hour,
        lead(planned_sec) OVER run - planned_sec AS planned,
        greatest(lead(real_sec) OVER run - real_sec, 0) AS observed
    FROM {realized_timetable}
    WHERE route_id IS NOT NULL
    WINDOW run AS (PARTITION BY service_date, trip_id ORDER BY stop_sequence, planned_sec, stop_id)
    QUALIFY source = 'reported' AND lead(source) OVER run = 'reported' AND planned >= 0
)
SELECT
    route_id, from_stop_id, to_stop_id, hour,
    count(*) AS n_passes,
    median(planned) AS planned_run_sec,
    median(observed) AS median_run_sec,
    CASE WHEN count(*) >= 5 THEN list_sort(list(observed))[(85 * count(*) + 99) // 100] END AS advised_run_sec,
    advised_run_sec - planned_run_sec AS change_sec
FROM passes
GROUP BY route_id, from_stop_id, to_stop_id, hour
