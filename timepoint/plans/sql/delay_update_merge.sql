WITH winners AS {parts/winning_messages}
SELECT * FROM delays ANTI JOIN winners USING (service_date, trip_id, stop_id, planned_arrival)
UNION ALL
SELECT * EXCLUDE (update_id, issued_at, change_type) FROM winners WHERE change_type = 'upsert'
