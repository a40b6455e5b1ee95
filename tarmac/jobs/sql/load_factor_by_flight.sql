-- Booked segments against seat capacity for every flight.
WITH booked AS (SELECT flight_id, count(*) AS n FROM ticket_flights GROUP BY flight_id),
     cap AS (SELECT aircraft_code, count(aircraft_code) AS n FROM seats WHERE aircraft_code IS NOT NULL GROUP BY aircraft_code)
SELECT f.flight_id, coalesce(b.n, 0) AS booked, coalesce(c.n, 0) AS seats,
       CASE WHEN coalesce(c.n, 0) > 0 THEN coalesce(b.n, 0)::DOUBLE / c.n END AS load_factor
FROM flights f
LEFT JOIN booked b ON f.flight_id = b.flight_id
LEFT JOIN cap c ON f.aircraft_code = c.aircraft_code
