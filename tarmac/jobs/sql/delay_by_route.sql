-- Mean and worst arrival delay in minutes per route over arrived flights.
SELECT departure_airport, arrival_airport, count(*) AS flights,
       avg((epoch(actual_arrival) - epoch(scheduled_arrival)) / 60.0) AS avg_arrival_delay_min,
       max((epoch(actual_arrival) - epoch(scheduled_arrival)) / 60.0) AS max_arrival_delay_min
FROM flights
WHERE status = 'Arrived' AND actual_arrival IS NOT NULL
GROUP BY 1, 2
