WITH figures AS (
    SELECT
        served.*,
        coalesce(COLUMNS(['n_delay_events', 'avg_delay_min', 'share_over_5min', 'share_on_time_or_early']), 0),
        n_arrivals * greatest(avg_delay_min, 0) * greatest(n_delay_events, 1) AS impact_score
    FROM {parts/stop_activity} served
    LEFT JOIN {stop_delay_kpis} USING (stop_id)
)
SELECT
    *,
    impact_score / coalesce(nullif(max(impact_score) OVER (), 0), 1) AS norm_impact,
    n_arrivals / max(n_arrivals) OVER () AS norm_arrivals,
    0.7 * norm_impact + 0.3 * norm_arrivals AS hotspot_score
FROM figures
