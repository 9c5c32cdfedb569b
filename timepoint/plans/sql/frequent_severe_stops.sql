SELECT stop_id, count(*) AS est_severe_events, (sum(count(*)) OVER ())::BIGINT AS n_severe_total
FROM delays
WHERE delay_min > 5 AND stop_id IS NOT NULL
GROUP BY stop_id
ORDER BY est_severe_events DESC, stop_id
LIMIT 100
