-- Delays of every flight as the interval's hour field and as total whole hours.
SELECT flight_id,
       (trunc((epoch(actual_departure) - epoch(scheduled_departure)) / 3600)::BIGINT % 24)::INTEGER AS delay_departure,
       (trunc((epoch(actual_arrival) - epoch(scheduled_arrival)) / 3600)::BIGINT % 24)::INTEGER AS delay_arrival,
       trunc((epoch(actual_departure) - epoch(scheduled_departure)) / 3600)::BIGINT AS delay_departure_total,
       trunc((epoch(actual_arrival) - epoch(scheduled_arrival)) / 3600)::BIGINT AS delay_arrival_total
FROM flights
