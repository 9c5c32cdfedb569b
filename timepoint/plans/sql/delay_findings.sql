WITH worst AS (SELECT * FROM {worst_route_rankings} WHERE rank_no = 1),
found (finding, subject, value, sentence) AS (
    SELECT
        'route_avg',
        route_label,
        avg_delay_min,
        printf(
            'Route %s has the highest average delay: %.1f minutes across %d recorded delay events.',
            route_label, avg_delay_min, n_events
        )
    FROM worst
    WHERE ranking = 'avg' AND avg_delay_min IS NOT NULL
    UNION ALL
    SELECT
        'route_share',
        route_label,
        share_over_5min,
        printf(
            'Route %s shows the highest share of severe delays (>5 min): %.1f%%.', route_label, 100 * share_over_5min
        )
    FROM worst
    WHERE ranking = 'share'
    UNION ALL
    SELECT
        'hour',
        hour::VARCHAR,
        avg_delay_min,
        printf('The highest average delay occurs around hour %d: %.1f minutes on average.', hour, avg_delay_min)
    FROM {worst_hour}
)
SELECT finding, subject, value, coalesce(sentence, fallback) AS sentence
FROM (
    VALUES
        ('route_avg', 'No route has a recorded delay, so none can be named as the worst on average.'),
        ('route_share', 'No route has events, so there is no share of severe delays to compare.'),
        ('hour', 'No event has both a planned hour and a delay, so there is no worst hour.')
) listed (finding, fallback)
LEFT JOIN found USING (finding)
