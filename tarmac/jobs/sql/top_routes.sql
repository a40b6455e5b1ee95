-- The twenty routes carrying the most booked segments.
WITH r AS (
  SELECT f.departure_airport, f.arrival_airport, count(*) AS segments
  FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
  GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY segments DESC, departure_airport, arrival_airport))::INTEGER AS rank_no,
       departure_airport, arrival_airport, segments
FROM r
ORDER BY segments DESC, departure_airport, arrival_airport
LIMIT 20
