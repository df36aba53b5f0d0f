-- uses: response_objects
SELECT response_id, position, direction, upper(trim(sent.flight.iataNumber)) AS flight_iata,
       sent.airline.name AS airline,
       lower(trim(sent.departure.iataCode)) AS dep_airport, @time(sent.departure.scheduledTime) AS dep_time_sched,
       @time(sent.departure.actualTime) AS dep_time_actual, @delay(sent.departure.delay) AS dep_delay,
       lower(trim(sent.arrival.iataCode)) AS arr_airport, @time(sent.arrival.scheduledTime) AS arr_time_sched,
       @time(sent.arrival.actualTime) AS arr_time_actual, @delay(sent.arrival.delay) AS arr_delay
FROM response_objects
