WITH baselines AS (
    SELECT measured.impact_score AS minutes, rank_no
    FROM {route_delay_kpis} measured
    LEFT JOIN {parts/ranked_routes} USING (route_id)
),
options AS (
    SELECT top_n, unnest([10, 25, 50, 75, 100]) AS improvement_pct FROM unnest([5, 10, 15, 50, 100, 500]) sizes (top_n)
)
SELECT *, if(baseline_total_delay_min > 0, reduction_delay_min / baseline_total_delay_min, 0) AS reduction_pct
FROM (
    SELECT
        *,
        (SELECT coalesce(sum(minutes), 0) FROM baselines) AS baseline_total_delay_min,
        (SELECT coalesce(sum(minutes), 0) FROM baselines WHERE rank_no <= top_n) * improvement_pct / 100
            AS reduction_delay_min
    FROM options
)
