WITH measured AS {route_delay_kpis},
candidates AS (
    SELECT 'avg' AS ranking, avg_delay_min AS badness, * FROM measured
    UNION ALL SELECT 'avg_supported', avg_delay_min, * FROM measured WHERE n_events >= 50
    UNION ALL SELECT 'share', share_over_5min, * FROM measured
)
SELECT
    ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY badness DESC NULLS LAST, route_id)::INT AS rank_no,
    route_id,
    coalesce(nullif(route_short_name, ''), route_id) AS route_label,
    n_events,
    avg_delay_min,
    share_over_5min
FROM candidates
QUALIFY rank_no <= 15
