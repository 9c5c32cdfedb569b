SELECT
    is_improved,
    count(*) AS n_routes,
    coalesce(sum(baseline_total_delay_min), 0) AS baseline_total_delay_min,
    coalesce(sum(scenario_total_delay_min), 0) AS scenario_total_delay_min
FROM {scenario_routes}
GROUP BY ALL
