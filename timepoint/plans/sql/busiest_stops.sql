SELECT row_number() OVER (ORDER BY n_arrivals DESC, stop_id)::INT AS rank_no, stop_id, stop_name, n_arrivals
FROM {parts/stop_activity}
QUALIFY rank_no <= 20
