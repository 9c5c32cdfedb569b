SELECT * EXCLUDE (stop_lat, stop_lon, share_on_time_or_early, norm_impact, norm_arrivals)
FROM {parts/ranked_stops}
WHERE rank_no <= 15
