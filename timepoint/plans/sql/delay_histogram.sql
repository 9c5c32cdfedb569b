WITH bounds AS (
    SELECT least_delay - margin AS lo, most_delay + margin AS hi
    FROM (
        SELECT
            min(delay_min) AS least_delay,
            max(delay_min) AS most_delay,
            if(least_delay = most_delay, 0.5, 0)::DOUBLE AS margin
        FROM delays
    )
    WHERE least_delay IS NOT NULL
)
SELECT
    bin_no,
    lo + (bin_no - 1) * (hi - lo) / 40 AS bin_start,
    lo + bin_no * (hi - lo) / 40 AS bin_end,
    count(delay_min) AS n_events
FROM (SELECT *, unnest(range(1, 41))::INT AS bin_no FROM bounds)
LEFT JOIN delays
    ON 40 * (delay_min - lo) >= (bin_no - 1) * (hi - lo) AND (40 * (delay_min - lo) < bin_no * (hi - lo) OR bin_no = 40)
GROUP BY ALL
