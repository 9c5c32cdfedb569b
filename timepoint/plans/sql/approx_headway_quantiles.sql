SELECT
    route_type,
    (arrival_sec // 3600)::INT AS hour,
    count(*) AS n_headways,
    list(headway_min ORDER BY headway_min)[ceil(count(*) * 0.5::DOUBLE)::BIGINT] AS p50_min,
    list(headway_min ORDER BY headway_min)[ceil(count(*) * 0.9::DOUBLE)::BIGINT] AS p90_min
FROM {headways}
LEFT JOIN routes USING (route_id)
GROUP BY ALL
