-- Source rows whose non-NULL reference matches no parent key.
SELECT 'flights.aircraft_code' AS relation, f.flight_id::VARCHAR AS child_id, f.aircraft_code AS missing_value
FROM flights f WHERE f.aircraft_code IS NOT NULL AND f.aircraft_code NOT IN (SELECT aircraft_code FROM aircrafts WHERE aircraft_code IS NOT NULL)
UNION ALL
SELECT 'flights.departure_airport', f.flight_id::VARCHAR, f.departure_airport
FROM flights f WHERE f.departure_airport IS NOT NULL AND f.departure_airport NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)
UNION ALL
SELECT 'flights.arrival_airport', f.flight_id::VARCHAR, f.arrival_airport
FROM flights f WHERE f.arrival_airport IS NOT NULL AND f.arrival_airport NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)
UNION ALL
SELECT 'ticket_flights.flight_id', tf.ticket_no || '|' || tf.flight_id::VARCHAR, tf.flight_id::VARCHAR
FROM ticket_flights tf WHERE tf.flight_id IS NOT NULL AND tf.flight_id NOT IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL)
UNION ALL
SELECT 'ticket_flights.ticket_no', tf.ticket_no || '|' || tf.flight_id::VARCHAR, tf.ticket_no
FROM ticket_flights tf WHERE tf.ticket_no IS NOT NULL AND tf.ticket_no NOT IN (SELECT ticket_no FROM tickets WHERE ticket_no IS NOT NULL)
