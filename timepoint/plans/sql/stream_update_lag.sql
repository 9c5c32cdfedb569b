WITH lags AS (
    SELECT
        to_timestamp(floor(epoch_us(issued_at) / 3600e6) * 3600) AS issued_hour,
        (epoch_us(issued_at) - ((service_date - DATE '1970-01-01') * 86400 + sec) * 1000000) / 60e6 AS lag_min
    FROM (SELECT DISTINCT * FROM delay_updates)
    LEFT JOIN {parts/valid_times} ON text = actual_arrival
)
SELECT
    issued_hour,
    count(*) AS n_messages,
    count(lag_min) AS n_timed,
    count(*) FILTER (lag_min > 120) AS n_late,
    max(lag_min) AS max_lag_min
FROM lags
GROUP BY ALL
