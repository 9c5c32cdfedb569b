WITH totals AS (
    SELECT coalesce(sum(minutes), 0) AS baseline, coalesce(sum(minutes / 2) FILTER (rank_no <= 10), 0) AS saved
    FROM (SELECT stop_id, greatest(avg_delay_min, 0) * n_delay_events AS minutes FROM {stop_delay_kpis})
    LEFT JOIN {parts/ranked_stops} USING (stop_id)
    WHERE stop_id IS NOT NULL
)
SELECT
    unnest(['baseline_total_delay_min', 'scenario_total_delay_min', 'reduction_delay_min', 'reduction_pct']) AS metric,
    unnest([baseline, baseline - saved, saved, if(baseline > 0, saved / baseline, 0)]) AS value
FROM totals
