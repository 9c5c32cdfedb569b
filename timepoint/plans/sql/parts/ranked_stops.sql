SELECT row_number() OVER (ORDER BY round(hotspot_score, 9) DESC, stop_id)::INT AS rank_no, *
FROM {stop_hotspots}
