WITH impacts (level, entity_id, impact_score) AS (
    SELECT 'route', route_id, avg(delay_min) * count(*) FROM delays GROUP BY route_id
    UNION ALL SELECT 'stop', stop_id, avg(delay_min) * count(*) FROM delays GROUP BY stop_id
)
SELECT
    level,
    entity_id,
    row_number() OVER ranked AS rank_no,
    impact_score,
    sum(impact_score) OVER ranked / sum(impact_score) OVER (PARTITION BY level) AS cumulative_share,
    rank_no / count(*) OVER (PARTITION BY level) AS entity_share
FROM impacts
WHERE entity_id IS NOT NULL AND impact_score > 0
WINDOW ranked AS (PARTITION BY level ORDER BY round(impact_score, 6) DESC, entity_id)
