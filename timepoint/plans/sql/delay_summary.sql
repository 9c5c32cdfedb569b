SELECT
    unnest(['n_delay_events', 'avg_delay_min', 'share_over_5min', 'share_on_time_or_early']) AS metric,
    unnest([n_events, avg_delay_min, share_over_5min, share_on_time_or_early]) AS value
FROM {delay_kpis}
