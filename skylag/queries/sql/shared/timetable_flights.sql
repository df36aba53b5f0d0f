SELECT ingest_seq, lower(trim(airport_iata)) AS airport_iata, fetched_at,
       upper(trim(flight.iata_number)) AS flight_iata, airline.name AS airline,
       lower(trim(departure.iata_code)) AS dep_airport, @time(departure.scheduled_time) AS dep_time_sched,
       @delay(departure.delay) AS dep_delay,
       lower(trim(arrival.iata_code)) AS arr_airport, @time(arrival.scheduled_time) AS arr_time_sched,
       @delay(arrival.delay) AS arr_delay
FROM timetable
