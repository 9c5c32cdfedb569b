WITH late AS (
    SELECT *, translate(trim(reason, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidied
    FROM delays
    WHERE route_id IS NOT NULL AND delay_min > 0
),
causes AS (
    SELECT
        route_id,
        CASE
            WHEN coalesce(tidied, '') = '' THEN 'unknown'
            WHEN tidied IN (
                'on_time', 'early_departure', 'vehicle_late', 'connection_wait', 'signal_failure',
                'infrastructure_issue', 'congestion'
            ) THEN tidied
            ELSE 'other'
        END AS cause,
        count(*) AS n_late_events,
        sum(delay_min)::BIGINT AS late_minutes
    FROM late
    GROUP BY ALL
)
SELECT *, late_minutes / sum(late_minutes) OVER (PARTITION BY route_id) AS share_of_route FROM causes
