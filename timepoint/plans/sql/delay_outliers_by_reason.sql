SELECT reason, delay_min, count(*) AS n_events
FROM delays
JOIN {delay_box_by_reason} USING (reason)
WHERE delay_min NOT BETWEEN whisker_low AND whisker_high
GROUP BY ALL
