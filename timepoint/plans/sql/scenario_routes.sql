SELECT
    measured.* REPLACE (
        nullif(route_short_name, '') AS route_short_name, nullif(route_long_name, '') AS route_long_name
    ),
    impact_score AS baseline_total_delay_min,
    coalesce(rank_no <= 10, false) AS is_improved,
    avg_delay_min * if(is_improved AND avg_delay_min > 0, 0.5, 1) AS scenario_avg_delay_min,
    impact_score * if(is_improved, 0.5, 1) AS scenario_total_delay_min
FROM {route_delay_kpis} measured
LEFT JOIN (SELECT route_id, rank_no FROM {parts/ranked_routes}) USING (route_id)
