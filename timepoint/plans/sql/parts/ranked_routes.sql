SELECT row_number() OVER (ORDER BY round(priority_score, 9) DESC, route_id)::INT AS rank_no, *
FROM {route_priority}
