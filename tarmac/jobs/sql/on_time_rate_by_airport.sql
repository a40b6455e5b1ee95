-- Departed flights per airport and those at most 15 minutes late.
SELECT departure_airport, count(*) AS departed,
       count(*) FILTER (WHERE epoch(actual_departure) - epoch(scheduled_departure) <= 15 * 60) AS on_time,
       (count(*) FILTER (WHERE epoch(actual_departure) - epoch(scheduled_departure) <= 15 * 60))::DOUBLE / count(*) AS on_time_rate
FROM flights
WHERE actual_departure IS NOT NULL
GROUP BY departure_airport
