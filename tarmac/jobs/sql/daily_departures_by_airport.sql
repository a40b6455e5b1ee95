-- Scheduled, departed and cancelled flights per departure airport and UTC day.
SELECT departure_airport, scheduled_departure::DATE AS day, count(*) AS flights,
       count(actual_departure) AS departed, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
FROM flights
GROUP BY 1, 2
