WITH totals AS (
    SELECT coalesce(sum(impact_score), 0) AS baseline, coalesce(sum(impact_score / 2) FILTER (is_improved), 0) AS saved
    FROM {scenario_routes}
)
SELECT
    unnest(['baseline_total_delay_min', 'scenario_total_delay_min', 'reduction_delay_min', 'reduction_pct']) AS metric,
    unnest([baseline, baseline - saved, saved, if(baseline > 0, saved / baseline, 0)]) AS value
FROM totals
