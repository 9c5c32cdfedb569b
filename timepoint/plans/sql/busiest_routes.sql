SELECT row_number() OVER (ORDER BY n_trips DESC, route_id)::INT AS rank_no, * EXCLUDE (route_type)
FROM {route_schedule_kpis}
QUALIFY rank_no <= 20
