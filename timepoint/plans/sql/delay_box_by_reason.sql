WITH quartiles AS (
    SELECT
        reason,
        count(*) AS n_events,
        quantile_cont(delay_min::DOUBLE, 0.25) AS q1,
        quantile_cont(delay_min::DOUBLE, 0.5) AS median,
        quantile_cont(delay_min::DOUBLE, 0.75) AS q3
    FROM delays
    WHERE delay_min IS NOT NULL
    GROUP BY ALL
),
boxes AS (
    SELECT
        quartiles.*,
        min(least(delay_min, q1)) FILTER (delay_min >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
        max(greatest(delay_min, q3)) FILTER (delay_min <= q3 + 1.5 * (q3 - q1)) AS whisker_high
    FROM quartiles
    JOIN delays USING (reason)
    GROUP BY ALL
)
SELECT boxes.*, count(*) FILTER (delay_min < whisker_low OR delay_min > whisker_high) AS n_outliers
FROM boxes
JOIN delays USING (reason)
GROUP BY ALL
