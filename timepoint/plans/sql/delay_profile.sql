WITH events AS {delays_enriched},
texts AS (
    SELECT column_name, text, count(*) AS n
    FROM events UNPIVOT (text FOR column_name IN (
        trip_id, stop_id, route_id, planned_arrival, actual_arrival, reason, route_short_name, route_long_name
    ))
    GROUP BY ALL
),
numbers AS (
    SELECT
        unnest(['service_date', 'delay_min', 'route_type']) AS column_name,
        unnest([service_date - DATE '1970-01-01', delay_min, route_type])::DOUBLE AS number
    FROM events
)
SELECT
    column_name,
    coalesce(sum(n), 0)::BIGINT AS n_values,
    count(text) AS n_unique,
    first(text ORDER BY n DESC, text) AS top_value,
    max(n) AS top_freq
FROM unnest([
    'trip_id', 'stop_id', 'route_id', 'planned_arrival', 'actual_arrival', 'reason', 'route_short_name',
    'route_long_name'
]) listed (column_name)
LEFT JOIN texts USING (column_name)
GROUP BY ALL
UNION ALL BY NAME
SELECT
    column_name,
    count(number) AS n_values,
    avg(number) AS mean_value,
    stddev_samp(number) FILTER (column_name <> 'service_date') AS std_value,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max_value
FROM unnest(['service_date', 'delay_min', 'route_type']) listed (column_name)
LEFT JOIN numbers USING (column_name)
GROUP BY ALL
