SELECT service_id, service_date
FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS service_date FROM calendar)
WHERE service_id IS NOT NULL
    AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
UNION
SELECT service_id, exception_date
FROM calendar_dates
WHERE exception_type = 1 AND service_id IS NOT NULL AND exception_date IS NOT NULL
EXCEPT
SELECT service_id, exception_date FROM calendar_dates WHERE exception_type = 2
