-- Seats per aircraft code in the seat table.
SELECT aircraft_code, count(aircraft_code) AS seats_cnt
FROM seats
WHERE aircraft_code IS NOT NULL
GROUP BY aircraft_code
