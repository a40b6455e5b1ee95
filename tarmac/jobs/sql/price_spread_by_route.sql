-- Price range and mean per route and fare class.
SELECT f.departure_airport, f.arrival_airport, tf.fare_conditions, count(*) AS segments,
       min(tf.amount) AS min_amount, max(tf.amount) AS max_amount, avg(tf.amount)::DOUBLE AS avg_amount
FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
GROUP BY 1, 2, 3
