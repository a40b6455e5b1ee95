-- Booked segments over seats offered per route and month, cancelled flights excluded.
WITH booked AS (SELECT flight_id, count(*) AS n FROM ticket_flights GROUP BY flight_id),
     cap AS (SELECT aircraft_code, count(aircraft_code) AS n FROM seats WHERE aircraft_code IS NOT NULL GROUP BY aircraft_code)
SELECT f.departure_airport, f.arrival_airport, strftime(f.scheduled_departure, '%Y-%m') AS month,
       count(*) AS flights, coalesce(sum(b.n), 0) AS booked, coalesce(sum(c.n), 0) AS seats,
       CASE WHEN coalesce(sum(c.n), 0) > 0 THEN coalesce(sum(b.n), 0)::DOUBLE / sum(c.n) END AS load_factor
FROM flights f
LEFT JOIN booked b ON f.flight_id = b.flight_id
LEFT JOIN cap c ON f.aircraft_code = c.aircraft_code
WHERE f.status IS DISTINCT FROM 'Cancelled'
GROUP BY 1, 2, 3
