WITH figures AS (
    SELECT
        route_id,
        nullif(scheduled.route_short_name, '') AS route_short_name,
        nullif(scheduled.route_long_name, '') AS route_long_name,
        route_type,
        n_trips,
        coalesce(COLUMNS(['n_events', 'avg_delay_min', 'share_over_5min', 'share_on_time_or_early', 'impact_score']), 0)
    FROM {route_schedule_kpis} scheduled
    LEFT JOIN {route_delay_kpis} USING (route_id)
)
SELECT
    *,
    impact_score / coalesce(nullif(max(impact_score) OVER (), 0), 1) AS norm_impact,
    n_trips / max(n_trips) OVER () AS norm_trips,
    share_over_5min / coalesce(nullif(max(share_over_5min) OVER (), 0), 1) AS norm_share_over_5,
    0.5 * norm_impact + 0.3 * norm_trips + 0.2 * norm_share_over_5 AS priority_score
FROM figures
