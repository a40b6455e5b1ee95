-- The hundred passengers with the most segments.
WITH per AS (
  SELECT t.passenger_id, count(*) AS segments, count(DISTINCT tf.ticket_no) AS tickets
  FROM ticket_flights tf JOIN tickets t ON tf.ticket_no = t.ticket_no
  GROUP BY t.passenger_id)
SELECT (row_number() OVER (ORDER BY segments DESC, passenger_id))::INTEGER AS rank_no, passenger_id, segments, tickets
FROM per
ORDER BY segments DESC, passenger_id
LIMIT 100
