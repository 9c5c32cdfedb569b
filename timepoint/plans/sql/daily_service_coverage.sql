SELECT
    route_id,
    service_date,
    count(*) AS n_scheduled,
    count(reported) AS n_observed,
    n_observed / n_scheduled AS coverage
FROM trips
JOIN {service_days} USING (service_id)
LEFT JOIN (SELECT DISTINCT trip_id, service_date, true AS reported FROM delays) USING (trip_id, service_date)
WHERE route_id IS NOT NULL AND service_date IN (SELECT service_date FROM delays)
GROUP BY route_id, service_date
