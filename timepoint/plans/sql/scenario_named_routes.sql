WITH named AS (SELECT * FROM {route_delay_kpis} WHERE route_short_name <> '' AND route_long_name <> ''),
scored AS (
    SELECT
        route_id,
        0.5 * coalesce(impact_score / nullif(max(impact_score) OVER (), 0), 0)
            + 0.3 * (n_trips / max(n_trips) OVER ())
            + 0.2 * coalesce(share_over_5min / nullif(max(share_over_5min) OVER (), 0), 0) AS score
    FROM {route_schedule_kpis}
    LEFT JOIN named USING (route_id)
),
totals AS (
    SELECT
        coalesce(sum(impact_score), 0) AS baseline,
        coalesce(sum(impact_score / 2) FILTER (score IS NOT NULL), 0) AS saved
    FROM named
    LEFT JOIN (FROM scored ORDER BY round(score, 9) DESC, route_id LIMIT 10) USING (route_id)
)
SELECT
    unnest(['baseline_total_delay_min', 'scenario_total_delay_min', 'reduction_delay_min', 'reduction_pct']) AS metric,
    unnest([baseline, baseline - saved, saved, if(baseline > 0, saved / baseline, 0)]) AS value
FROM totals
