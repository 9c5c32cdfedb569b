SELECT route_id, n_trips, n_events, avg_delay_min, share_over_5min, impact_score, priority_score FROM {route_priority}
