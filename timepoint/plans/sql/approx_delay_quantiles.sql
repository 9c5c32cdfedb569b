SELECT
    route_id,
    len(sorted) AS n_delays,
    sorted[ceil(n_delays * 0.5::DOUBLE)::BIGINT] AS p50,
    sorted[ceil(n_delays * 0.9::DOUBLE)::BIGINT] AS p90,
    sorted[ceil(n_delays * 0.99::DOUBLE)::BIGINT] AS p99
FROM (
    SELECT route_id, list(delay_min ORDER BY delay_min) AS sorted
    FROM delays
    WHERE route_id IS NOT NULL AND delay_min IS NOT NULL
    GROUP BY ALL
)
