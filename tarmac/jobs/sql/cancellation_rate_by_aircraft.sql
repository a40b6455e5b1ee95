-- Cancellation rate per aircraft code found in flights, with its model.
SELECT f.aircraft_code, a.model, count(*) AS flights,
       count(*) FILTER (WHERE f.status = 'Cancelled') AS cancelled,
       (count(*) FILTER (WHERE f.status = 'Cancelled'))::DOUBLE / count(*) AS cancellation_rate
FROM flights f LEFT JOIN aircrafts a ON f.aircraft_code = a.aircraft_code
GROUP BY f.aircraft_code, a.model
