-- Consecutive legs of a ticket connecting at one airport within a day.
WITH legs AS (
  SELECT tf.ticket_no, f.flight_id, f.scheduled_departure, f.scheduled_arrival, f.departure_airport, f.arrival_airport,
         lead(f.flight_id) OVER w AS to_flight_id, lead(f.departure_airport) OVER w AS next_dep,
         lead(f.scheduled_departure) OVER w AS next_time
  FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
  WINDOW w AS (PARTITION BY tf.ticket_no ORDER BY f.scheduled_departure, f.flight_id))
SELECT ticket_no, flight_id AS from_flight_id, to_flight_id, arrival_airport AS airport_code,
       trunc((epoch(next_time) - epoch(scheduled_arrival)) / 60)::BIGINT AS gap_minutes
FROM legs
WHERE to_flight_id IS NOT NULL AND arrival_airport = next_dep
  AND trunc((epoch(next_time) - epoch(scheduled_arrival)) / 60) BETWEEN 0 AND 1440
