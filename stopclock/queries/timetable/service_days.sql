-- The dates on which each service runs.
(
    SELECT service_id, service_date
    FROM (
        SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS service_date FROM calendar
    )
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
    EXCEPT
    SELECT service_id, exception_date FROM calendar_dates WHERE exception_type = 2
)
UNION
SELECT service_id, exception_date FROM calendar_dates WHERE exception_type = 1
