SELECT * EXCLUDE (route_type, share_on_time_or_early, norm_impact, norm_trips, norm_share_over_5)
FROM {parts/ranked_routes}
WHERE rank_no <= 15
