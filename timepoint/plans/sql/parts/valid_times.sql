-- Every valid time text that the tables hold, with its seconds.
SELECT text, 3600 * part[1]::BIGINT + 60 * part[2]::BIGINT + part[3]::BIGINT AS sec
FROM (
    SELECT text, string_split(trim(text, ' '), ':') AS part
    FROM (
        SELECT unnest([arrival_time, departure_time]) AS text FROM stop_times
        UNION SELECT unnest([planned_arrival, actual_arrival]) FROM delays
        UNION SELECT unnest([planned_arrival, actual_arrival]) FROM delay_updates
        UNION SELECT unnest([leg.board_time, leg.alight_time]) FROM (SELECT unnest(legs) AS leg FROM ridership)
    )
    WHERE regexp_full_match(text, ' *[0-9]{1,3}:[0-9]{1,3}:[0-9]{1,3} *')
)
