WITH lines AS (
    SELECT calls.*, (service_date, calls.route_id, direction_id, stop_id) AS line
    FROM {realized_timetable} calls JOIN trips USING (trip_id)
    WHERE calls.route_id IS NOT NULL
), spells AS (
    SELECT *, count(*) FILTER (gap > 900) OVER (PARTITION BY line ORDER BY planned_sec) AS spell
    FROM (SELECT *, planned_sec - lag(planned_sec) OVER (PARTITION BY line ORDER BY planned_sec) AS gap FROM lines)
), gaps AS (
    SELECT
        route_id, source,
        (planned_sec - lag(planned_sec) OVER (PARTITION BY line, spell ORDER BY planned_sec)) / 60 AS planned,
        (real_sec - lag(real_sec) OVER (PARTITION BY line, spell ORDER BY real_sec)) / 60 AS observed
    FROM spells
    WINDOW whole AS (PARTITION BY line, spell)
    QUALIFY max(planned_sec) OVER whole - min(planned_sec) OVER whole >= 3600 AND bool_or(source = 'reported') OVER whole
)
SELECT
    route_id,
    count(*) AS n_calls,
    avg((source = 'reported')::INT) AS share_reported,
    sum(planned * planned) / (2 * sum(planned)) AS scheduled_wait_min,
    sum(observed * observed) / nullif(2 * sum(observed), 0) AS actual_wait_min,
    actual_wait_min - scheduled_wait_min AS excess_wait_min
FROM gaps
GROUP BY route_id
