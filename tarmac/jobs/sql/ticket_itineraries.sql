-- Each ticket's legs in time order: count, first departure, origin, destination, airport path.
WITH legs AS (
  SELECT tf.ticket_no, f.flight_id, f.scheduled_departure, f.departure_airport, f.arrival_airport,
         row_number() OVER (PARTITION BY tf.ticket_no ORDER BY f.scheduled_departure, f.flight_id) AS i,
         count(*) OVER (PARTITION BY tf.ticket_no) AS n
  FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id)
SELECT ticket_no, max(n) AS legs,
       max(scheduled_departure) FILTER (WHERE i = 1) AS first_departure,
       max(departure_airport) FILTER (WHERE i = 1) AS origin,
       max(arrival_airport) FILTER (WHERE i = n) AS destination,
       max(departure_airport) FILTER (WHERE i = 1) || '-' || string_agg(arrival_airport, '-' ORDER BY i) AS path,
       max(n) > 1 AND max(departure_airport) FILTER (WHERE i = 1) = max(arrival_airport) FILTER (WHERE i = n) AS round_trip
FROM legs
GROUP BY ticket_no
