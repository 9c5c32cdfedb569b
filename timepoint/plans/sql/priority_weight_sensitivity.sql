WITH weighted AS (
    SELECT *, unnest(range(11 - a)) AS b FROM (SELECT *, unnest(range(11)) AS a FROM {route_priority})
),
ranked AS (
    SELECT
        *,
        a / 10 * norm_impact + b / 10 * norm_trips + (10 - a - b) / 10 * norm_share_over_5 AS score,
        row_number() OVER (PARTITION BY a, b ORDER BY round(score, 9) DESC, route_id)::INT AS rank_no
    FROM weighted
)
SELECT
    route_id,
    count(*)::INT AS n_top10,
    min(rank_no) AS best_rank,
    min(rank_no) FILTER (a = 5 AND b = 3) AS default_rank
FROM ranked
WHERE rank_no <= 10
GROUP BY ALL
