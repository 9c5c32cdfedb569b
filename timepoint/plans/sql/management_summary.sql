SELECT
    'scenario' AS section,
    metric AS item,
    list_position(
        ['baseline_total_delay_min', 'scenario_total_delay_min', 'reduction_delay_min', 'reduction_pct'], metric
    )::INT AS rank_no,
    NULL::VARCHAR AS label,
    value
FROM {scenario_summary}
UNION ALL
SELECT 'route', route_id, rank_no, coalesce(route_short_name, route_id), priority_score
FROM {parts/ranked_routes}
WHERE rank_no <= 15
UNION ALL
SELECT 'stop', stop_id, rank_no, nullif(stop_name, ''), hotspot_score FROM {parts/ranked_stops} WHERE rank_no <= 15
