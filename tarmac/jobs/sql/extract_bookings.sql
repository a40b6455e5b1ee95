-- The window extract in two parts: what was sold on the flights inside the window,
-- and the flights on which nothing was sold. Catalog values are looked up one by one.
WITH leg AS (
  SELECT *,
         (SELECT any_value(model) FROM aircrafts WHERE aircraft_code = flights.aircraft_code) AS model,
         (SELECT count(*) FROM seats WHERE aircraft_code = flights.aircraft_code
             AND aircraft_code IN (SELECT aircraft_code FROM aircrafts)) AS seats
  FROM flights
  WHERE scheduled_departure > TIMESTAMPTZ '2016-03-01 00:00:00+00'
    AND scheduled_departure < TIMESTAMPTZ '2016-05-01 00:00:00+00'
), sold AS (
  SELECT flight_id AS leg_id, tickets.ticket_no, passenger_id, passenger_name, flight_id, fare_conditions, amount
  FROM ticket_flights LEFT JOIN tickets USING (ticket_no)
  UNION ALL
  SELECT flight_id, NULL, NULL, NULL, NULL, NULL, NULL
  FROM leg WHERE flight_id NOT IN (SELECT flight_id FROM ticket_flights WHERE flight_id IS NOT NULL)
)
SELECT sold.* EXCLUDE (leg_id), flight_no, scheduled_departure, actual_departure,
       departure_airport, origin.airport_name AS airport_departure, origin.city AS city_departure,
       scheduled_arrival, actual_arrival,
       arrival_airport, target.airport_name AS airport_arrival, target.city AS city_arrival,
       status, CASE WHEN seats > 0 THEN aircraft_code END AS aircraft_code, model, nullif(seats, 0) AS seats_cnt
FROM sold
JOIN leg ON leg.flight_id = sold.leg_id
LEFT JOIN airports AS origin ON origin.airport_code = departure_airport
LEFT JOIN airports AS target ON target.airport_code = arrival_airport
