WITH severe_events AS (
    SELECT *, epoch_sec - lag(epoch_sec) OVER (PARTITION BY route_id ORDER BY epoch_sec) > 900 AS after_a_gap
    FROM {parts/events_in_real_time}
    WHERE severe = 1
),
numbered AS (
    SELECT *, count(*) FILTER (after_a_gap) OVER (PARTITION BY route_id ORDER BY epoch_sec) AS episode
    FROM severe_events
)
SELECT
    route_id,
    to_timestamp(min(epoch_sec)) AS started_at,
    to_timestamp(max(epoch_sec)) AS ended_at,
    count(*) AS n_events,
    count(DISTINCT trip_id) AS n_trips,
    max(delay_min) AS max_delay_min
FROM numbered
GROUP BY route_id, episode
HAVING n_trips >= 2
