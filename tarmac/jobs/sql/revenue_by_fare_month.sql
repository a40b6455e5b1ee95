-- Monthly segments and revenue per fare class over flights that were not cancelled.
SELECT strftime(f.scheduled_departure, '%Y-%m') AS month, tf.fare_conditions,
       count(*) AS segments, sum(tf.amount) AS revenue, sum(tf.amount)::DOUBLE / count(*) AS avg_amount
FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
WHERE f.status IS DISTINCT FROM 'Cancelled'
GROUP BY 1, 2
