WITH impacts AS (
    SELECT
        route_id,
        stop_id,
        stop_name,
        count(*) AS n_events,
        avg(delay_min) AS avg_delay_min,
        avg(severe) AS share_over_5min,
        avg(delay_min) * count(*) AS impact_score
    FROM {parts/events}
    LEFT JOIN stops USING (stop_id)
    WHERE route_id IS NOT NULL AND stop_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    route_id,
    row_number() OVER (PARTITION BY route_id ORDER BY round(impact_score, 6) DESC, stop_id)::INT AS rank_no,
    * EXCLUDE (route_id)
FROM impacts
WHERE impact_score > 0
QUALIFY rank_no <= 3
